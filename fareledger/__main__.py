import sys

from fareledger.cli import main

sys.exit(main())
