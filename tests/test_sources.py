import os
import uuid

from kinlink import schemas
from kinlink.sources import backup, ingest, jdbc


def test_csv_records_keep_spaces_and_empty_as_null(spark, scratch):
    path = os.path.join(scratch, "people.csv")
    # Made-up person rows for the test.
    with open(path, "w") as f:
        f.write(",".join(schemas.RECORD_COLUMNS) + "\n")
        f.write("1, SMITH ,ANA" + "," * 16 + "\n")
        f.write("2,LEE,,X" + "," * 15 + "\n")
    df = ingest.read_records(spark, path, fmt="csv")
    rows = {r.record_id: r for r in df.collect()}
    assert rows["1"].last_name == " SMITH " and rows["1"].middle_name is None
    assert rows["2"].first_name is None and rows["2"].middle_name == "X"
    assert df.schema == schemas.RECORDS or [f.name for f in df.schema] == list(schemas.RECORD_COLUMNS)


def test_csv_keeps_empty_apart_from_null(spark, scratch):
    df = spark.createDataFrame([("a", "", None), ("b", None, "")], "x string, y string, z string")
    root = os.path.join(scratch, "exports")
    path = backup.export_table(df, root, "t")
    back = backup.read_export(spark, path, df.schema)
    assert backup.same_rows(df, back)


def test_jdbc_load_once_and_read(spark):
    url = f"jdbc:derby:memory:kinlink{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.createDataFrame([(i, f"n{i}") for i in range(10)], "id int, name string")
    df.limit(0).write.jdbc(url, "PEOPLE", mode="overwrite", properties=props)
    assert jdbc.jdbc_load_once(df, url, "PEOPLE", props)
    assert not jdbc.jdbc_load_once(df, url, "PEOPLE", props)
    parts = jdbc.jdbc_read(spark, url, "PEOPLE", props, predicates=["\"id\" < 5", "\"id\" >= 5"])
    assert parts.rdd.getNumPartitions() == 2 and parts.count() == 10
    jdbc.jdbc_append(df.limit(3), url, "PEOPLE", props)
    assert jdbc.jdbc_read(spark, url, "PEOPLE", props).count() == 13


def test_export_keeps_every_text(spark, scratch):
    """Made-up values that a CSV file could change on the way."""
    texts = [" a ", "line\nbreak", "\r\n", 'say "x"', "\\", "\\N", "\\\\N", 'end\\"', "a,b", "", None, "\t", '"', "é"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "k int, a string, b string")
    path = backup.export_table(df, scratch, "texts")
    assert sorted(map(tuple, backup.read_export(spark, path, df.schema).collect())) == [(k, t, "x") for k, t in enumerate(texts)]
