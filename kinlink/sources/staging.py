"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from kinlink.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting its lineage.

    A lost executor then costs a second read, not the work that led to the table.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
