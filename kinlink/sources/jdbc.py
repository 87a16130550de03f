"""Keeping the tables in a relational database through JDBC.

Loads go through Spark's JDBC writer from the executors; reads can be split into parallel ranges
(``predicates``) so a large table is not pulled through one connection. A subquery may be passed
as the table to let the database do a join or filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table or a parenthesised subquery; one partition per predicate when given."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_is_empty(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    return jdbc_read(spark, url, table, properties).isEmpty()


def jdbc_load_once(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    """Load ``df`` into ``table`` only when the table is empty, keeping its definition.

    Returns True when it loaded. The table must exist; an existing definition (keys, types) is
    kept because the load truncates instead of dropping.
    """
    spark = df.sparkSession
    if not jdbc_is_empty(spark, url, table, properties):
        return False
    df.write.option("truncate", True).jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
    return True


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows (sampled candidates, predictions) to a table."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
