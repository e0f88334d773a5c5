from tablesync.llm.__main__ import main


def test_writes_report_to_output_directory(spark, corpus_dir, corpus, tmp_path):
    main(
        ["bpe_round_trip", "--corpus", corpus_dir, "--output", str(tmp_path / "report")]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(corpus)
