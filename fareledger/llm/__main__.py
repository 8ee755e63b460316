"""Run one corpus query with `python -m fareledger.llm <name> --input DATA` or through spark-submit."""

from fareledger.llm.cli import main

if __name__ == "__main__":
    main()
