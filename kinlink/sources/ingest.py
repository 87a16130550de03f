"""Loading the raw person records once into the store's records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink import schemas
from kinlink.operators.records import accepted_and_quarantined
from kinlink.sources.store import Store


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw person records with the fixed 19-column text schema, bound by position.

    CSV is read with a header and the explicit schema (empty cells are NULL, spaces kept);
    Parquet columns are bound by position and must already be text: nothing is inferred or cast.
    """
    if fmt == "csv":
        return spark.read.schema(schemas.RECORDS).option("header", True).csv(path)
    df = spark.read.parquet(path)
    if len(df.columns) != len(schemas.RECORD_COLUMNS):
        raise ValueError(f"expected {len(schemas.RECORD_COLUMNS)} columns, found {len(df.columns)}")
    bad = [f.name for f in df.schema.fields if f.dataType != schemas.RECORDS["record_id"].dataType]
    if bad:
        raise ValueError(f"record columns must be text: {bad}")
    return df.toDF(*schemas.RECORD_COLUMNS)


def ingest_records(spark: SparkSession, raw: DataFrame, store: Store) -> DataFrame:
    """Load the records once: accepted ids into ``records``, conflicting ids into ``quarantine``.

    Exact repeated rows count once. An id carried by two or more different rows goes with all
    its rows to the quarantine with reason 'conflicting_versions'. When the records table is
    already holds rows it is returned unchanged; an empty or stopped load is redone.
    """
    records_path, quarantine_path = store.path("records"), store.path("quarantine")
    if store.committed("records"):
        loaded = spark.read.schema(schemas.RECORDS).parquet(records_path)
        if not loaded.isEmpty():
            return loaded
    accepted, quarantined = accepted_and_quarantined(raw)
    conflicted = raw.join(quarantined.select("record_id", "reason"), "record_id", "inner")
    conflicted.write.mode("overwrite").parquet(quarantine_path)
    accepted.write.mode("overwrite").parquet(records_path)
    return spark.read.schema(schemas.RECORDS).parquet(records_path)


def quarantine(spark: SparkSession, store: Store) -> DataFrame:
    return spark.read.parquet(store.path("quarantine")).select(*schemas.RECORD_COLUMNS, F.col("reason"))
