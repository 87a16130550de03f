import pytest
from kinlink.schemas import RECORD_COLUMNS, RECORDS


def test_distance_edge_cases(spark):
    from pyspark.sql import functions as F

    from kinlink.functions import distance as D

    rows = [("KITTEN", "SITTING"), ("A" * 25, "B" * 25), (None, None), ("10001", "10001-0001"),
            ("1/2/1980", "11/2/1980"), ("900-12-3456", "900123456"), ("", "A"), ("A" * 12, "B" * 12), ("A", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(D.edit_capped(F.col("a"), F.col("b")).alias("e"), D.hamming_capped(F.col("a"), F.col("b")).alias("h")).collect()
    assert [r.e for r in got[:3]] == [3.0, 20.0, 21.0]
    assert [r.h for r in got[3:]] == [0.0, 7.0, 6.0, 0.0, 10.0, 11.0]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
