"""Candidate generation jobs: one per registered blocking rule, their union and a size profile."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kinlink.operators import blocking
from kinlink.operators.rules import RULES
from kinlink.sources.tables import records


def rule_job(query: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job that runs one registered rule over the person records of a data folder."""
    rule = RULES[query]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return blocking.block(records(spark, data_dir), rule)

    job.__name__ = query
    job.__doc__ = f"Candidate pairs (blocker, id1, id2) of the rule {rule.name!r}."
    return job


block_ssn = rule_job("block_ssn")
block_ssn_clean = rule_job("block_ssn_clean")
block_first_ssn = rule_job("block_first_ssn")
block_last_ssn = rule_job("block_last_ssn")
block_email = rule_job("block_email")
block_email_clean = rule_job("block_email_clean")
block_email_clean_ssn = rule_job("block_email_clean_ssn")
block_phone = rule_job("block_phone")
block_phone_clean = rule_job("block_phone_clean")
block_phone_clean_split = rule_job("block_phone_clean_split")
block_first_dob = rule_job("block_first_dob")
block_last_dob = rule_job("block_last_dob")
block_last_dob_year = rule_job("block_last_dob_year")
block_last_dob_year_gender = rule_job("block_last_dob_year_gender")
block_dob_filtered = rule_job("block_dob_filtered")
block_dob_filtered2 = rule_job("block_dob_filtered2")
block_first_dob_similar = rule_job("block_first_dob_similar")
block_name_dob = rule_job("block_name_dob")
block_last_first = rule_job("block_last_first")
block_last_first_filtered = rule_job("block_last_first_filtered")
block_phonetic_name = rule_job("block_phonetic_name")
block_last_zip = rule_job("block_last_zip")
block_first_address = rule_job("block_first_address")
block_first_mrn = rule_job("block_first_mrn")
block_first_mrn_filtered = rule_job("block_first_mrn_filtered")
block_maiden = rule_job("block_maiden")
block_maiden_filtered = rule_job("block_maiden_filtered")
block_maiden_filtered2 = rule_job("block_maiden_filtered2")


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id1, id2) over all registered rules: the pairs the matcher scores."""
    return blocking.union_candidates(records(spark, data_dir), list(RULES.values()))


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key groups of every registered rule before pairing, to foresee quadratic blocks."""
    return blocking.block_size_profile(records(spark, data_dir), list(RULES.values()))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two registered rules, the candidate pairs they share and those only one has."""
    return blocking.rule_overlap(records(spark, data_dir), list(RULES.values()))
