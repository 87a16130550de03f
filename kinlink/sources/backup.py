"""Backups of the label log and the candidate sample: gzip CSV export and restore.

NULL is written as ``\\N`` (the usual marker of database dumps) and '' as an empty quoted field,
so the two stay apart after a round trip. Exports go to ``<root>/<table>/run=<id>``; a run is read only once committed, and a restore reads
the latest committed run, so a stopped export is never taken for a backup. Earlier runs stay in
place (they are not this job's to delete).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinlink.sources import fs
from kinlink.sources.store import Store

# How NULL is spelt in exported CSV files.
NULL_MARKER = "\\N"


def _write_options(writer):
    return (
        writer.option("header", True)
        .option("compression", "gzip")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", '""')
    )


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with its text columns changed."""
    return df.withColumns({n: change(F.col(n)) for n, kind in df.dtypes if kind == "string"})


def _marked(text: Column) -> Column:
    """A further backslash before one at the start keeps such text apart from NULL_MARKER."""
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmarked(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def export_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as gzip CSV with a header to a new run folder; returns that folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    target = f"{root.rstrip('/')}/{name}/run={stamp}-{uuid.uuid4().hex[:8]}"
    _write_options(_texts(df, _marked).write.mode("errorifexists")).csv(target)
    return target


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one export run with the table's declared schema."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _texts(rows, _unmarked)


def latest_export(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed export run of a table, or None."""
    base = f"{root.rstrip('/')}/{name}"
    runs = [r for r in fs.subfolders(spark, base) if r.startswith("run=")]
    for r in sorted(runs, reverse=True):
        if fs.committed(spark, f"{base}/{r}"):
            return f"{base}/{r}"
    return None


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets over all columns (NULL equals NULL)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def export_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, T.StructType]], root: str) -> DataFrame:
    """Export each table, read it back with its schema and compare: (source, rows_written, rows_read_back, equal)."""
    out = []
    for name, (df, schema) in tables.items():
        src = df.select(*schema.fieldNames())
        path = export_table(src, root, name)
        back = read_export(spark, path, schema)
        out.append((name, src.count(), back.count(), same_rows(src, back)))
    return spark.createDataFrame(out, "source string, rows_written bigint, rows_read_back bigint, equal boolean")


def restore_backups(spark: SparkSession, store: Store, backups: dict[str, DataFrame]) -> DataFrame:
    """Seed each store table from its backup when it holds no rows: (target, rows, seeded).

    ``backups`` maps a store table ('labels', 'sampled_candidates') to the backup rows. The label
    log is keyed by (batch, id1, id2, ts) and the sample by (blocker, id1, id2); the backup's
    distinct rows are written. A table with rows is left untouched, so a rerun changes nothing.
    """
    out = []
    for target, backup in backups.items():
        seeded = False
        if not store.has_rows(target):
            store.append(target, backup.distinct())
            seeded = True
        out.append((target, store.read(target).count(), seeded))
    return spark.createDataFrame(out, "target string, rows bigint, seeded boolean")
