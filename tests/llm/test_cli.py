from fareledger.llm.cli import parse_arguments, run


def test_query_retains_generated_files_and_writes_output(
    spark, odd_dir, odd_rows, tmp_path
):
    archive_dir = str(tmp_path / "archives")
    output_dir = str(tmp_path / "result")
    run(
        spark,
        parse_arguments(
            [
                "archived_pages",
                "--input",
                odd_dir,
                "--files",
                archive_dir,
                "--output",
                output_dir,
            ]
        ),
    )
    assert spark.read.parquet(output_dir).count() == len(odd_rows["pages"])
    assert list(tmp_path.glob("archives/*.warc.gz"))
