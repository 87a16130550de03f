"""Record-level jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinlink.operators import records as R
from kinlink.sources.tables import records


def standardize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned identifiers and derived fields that blocking and comparison read."""
    return R.standardize(records(spark, data_dir))


def record_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's distinct usable phone numbers, split and cleaned."""
    return R.record_phones(records(spark, data_dir))


def record_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's distinct name tokens for name-based blocking."""
    return R.record_name_tokens(records(spark, data_dir))


def phonetic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined phonetic codes of each record's last and first name."""
    return R.phonetic_codes(records(spark, data_dir))


def mrn_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three neighbouring MRN buckets of each record."""
    return R.mrn_buckets(records(spark, data_dir))


def record_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids with more than one version, and the fields that differ."""
    return R.record_id_conflicts(records(spark, data_dir))
