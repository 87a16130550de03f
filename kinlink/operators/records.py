"""Record-level jobs: standardised fields, list-valued fields and conflicting versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.functions import standardize as S
from kinlink.schemas import RECORD_COLUMNS, RECORD_FIELDS


def standardize(records: DataFrame) -> DataFrame:
    """Cleaned identifiers and derived fields of every record (one row per input row)."""
    return records.select(
        "record_id",
        S.clean_ssn("ssn").alias("ssn_clean"),
        S.clean_phone("phone").alias("phone_clean"),
        S.clean_email("email").alias("email_clean"),
        S.clean_address("address1").alias("address1_clean"),
        S.initial("middle_name").alias("middle_initial"),
        S.initial("gender").alias("gender_initial"),
        S.birth_year("dob").alias("birth_year"),
    )


def record_phones(records: DataFrame) -> DataFrame:
    """(record_id, phone): each record's distinct usable numbers from phone and phone2."""
    return records.select(
        "record_id", F.explode(S.phone_pieces("phone", "phone2")).alias("phone")
    ).distinct()


def record_name_tokens(records: DataFrame) -> DataFrame:
    """(record_id, token): first and last name whole plus the words of a real alias."""
    tokens = S.name_tokens("first_name", "last_name", "alias_name")
    return records.select("record_id", F.explode(tokens).alias("token")).distinct()


def phonetic_codes(records: DataFrame) -> DataFrame:
    """(record_id, last_code, first_code): refined phonetic codes of the names."""
    return records.select(
        "record_id",
        S.phonetic_code("last_name").alias("last_code"),
        S.phonetic_code("first_name").alias("first_code"),
    )


def mrn_buckets(records: DataFrame) -> DataFrame:
    """(record_id, bucket): the three neighbouring MRN buckets of each record."""
    return records.select(
        "record_id", F.explode(S.mrn_buckets("mrn")).alias("bucket")
    ).distinct()


def _differs(c: str) -> Column:
    """Across the versions of one id: do the values of column ``c`` differ (NULL equals NULL)?"""
    nulls = F.col(f"{c}__nulls")
    return (F.col(f"{c}__min") != F.col(f"{c}__max")) | (
        (nulls > 0) & (nulls < F.col("versions"))
    )


def conflicting_ids(records: DataFrame) -> DataFrame:
    """(record_id) of the ids that come with two or more different rows.

    Rows are told apart by a 128-bit hash, so only ids and hashes are shuffled.
    """
    cells = [*RECORD_COLUMNS, *[F.col(c).isNull() for c in RECORD_COLUMNS]]
    digest = F.struct(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit(1), *cells).alias("b"))
    found = records.select("record_id", digest.alias("digest")).groupBy("record_id")
    found = found.agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    return found.where("low != high").select("record_id")


def versions_by_id(records: DataFrame) -> DataFrame:
    """Per conflicting record_id: versions (distinct rows), rows, and per column min, max and NULL count."""
    records = records.join(conflicting_ids(records), "record_id", "left_semi")
    distinct_rows = records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")]
    for c in RECORD_FIELDS:
        aggs += [
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    return distinct_rows.groupBy("record_id").agg(*aggs)


def record_id_conflicts(records: DataFrame) -> DataFrame:
    """Record ids that arrive with two or more different versions, and the fields that differ."""
    v = versions_by_id(records)
    fields = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in RECORD_FIELDS]))
    return v.select(
        "record_id",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("rows").cast("bigint").alias("rows"),
        fields.alias("fields"),
    )


def accepted_and_quarantined(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ids into accepted records (one version) and quarantined ids (several versions)."""
    accepted = records.join(conflicting_ids(records), "record_id", "left_anti").select(*RECORD_COLUMNS).distinct()
    rows = records.select("record_id").join(conflicting_ids(records), "record_id", "left_semi")
    return accepted, rows.distinct().withColumn("reason", F.lit("conflicting_versions"))
