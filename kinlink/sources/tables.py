"""Reading the stored tables of a data folder: one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinlink import schemas

# Stored table name -> the fixed schema it is read with.
TABLE_SCHEMAS = {
    "patients": schemas.RECORDS,
    "sampled_pairs": schemas.CANDIDATES,
    "pair_labels": schemas.LABELS,
    "pair_predictions": schemas.PREDICTIONS,
    "model_runs": schemas.MODEL_RUNS,
    "match_lists": schemas.MATCH_LISTS,
    "match_runs": schemas.MATCH_RUNS,
    "rule_runs": schemas.RULE_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, its columns in schema order (no inference beyond Parquet's own types)."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows of the person records (exact repeats once; versions kept)."""
    return records(spark, data_dir).distinct()
