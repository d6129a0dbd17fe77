"""The command line runs reports over a folder of tables."""

import os

from paymart.__main__ import main


def test_report_to_parquet(spark, sf0001, scratch):
    main(["report", "conform_mcc", "--tables", sf0001, "--out", scratch])
    back = spark.read.parquet(scratch)
    assert back.columns == ["mcc", "mcc_description"]
    assert back.count() == spark.read.parquet(os.path.join(sf0001, "mcc.parquet")).count()
