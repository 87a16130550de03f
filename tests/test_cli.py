import os

from kinlink.__main__ import jobs, main


def test_cli_lists_jobs_and_writes_a_result(spark, sf0001, scratch):
    available = jobs()
    assert "union_candidates" in available and "block_custom" in available and "blocker_report" in available
    out = os.path.join(scratch, "report")
    main(["blocker_report", sf0001, out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["blocker", "sampled", "valid", "labelled", "total_pairs"]
    assert back.count() >= 28
