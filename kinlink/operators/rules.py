"""The registered blocking rules, as presets of the generic blocking operator.

Rule names are the values stored in the ``blocker`` column of the candidate, sample and run
tables, so they must stay exactly as written here. Pair predicates always read raw fields.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinlink.functions import standardize as S
from kinlink.functions.distance import (
    differs,
    edit_within_or_missing,
    either_null,
    hamming_within_or_missing,
    letters_within,
)
from kinlink.operators.blocking import LETTERS, BlockingRule, near


def _c(name: str):
    return F.col(name)


def _letters(*names: str) -> tuple[str, ...]:
    return tuple(name + LETTERS for name in names)


def _all_lev_or_missing(names: tuple[str, ...], k: int, by_letters: tuple[str, ...] = ()):
    """All of ``names`` are within ``k`` edits or missing; the letters of some are compared first."""

    def pred(a, b):
        quick = [either_null(a(f), b(f)) | letters_within(a(f), b(f), k) for f in by_letters]
        return functools.reduce(Column.__and__, quick + [edit_within_or_missing(a(f), b(f), k) for f in names])

    return pred


def _ham_ssn_dob(a, b):
    return hamming_within_or_missing(a("ssn"), b("ssn"), 2) & hamming_within_or_missing(
        a("dob"), b("dob"), 2
    )


def _mrn_keys():
    first = _c("first_name")
    return F.transform(S.mrn_buckets("mrn"), lambda b: S.join_key(b.cast("string"), first))


def _name_dob_keys():
    dob = _c("dob")
    return F.transform(
        S.name_tokens("first_name", "last_name", "alias_name"), lambda t: S.join_key(t, dob)
    )


_NAME_LETTERS = _letters("last_name", "first_name")

# name used in queries -> rule
RULES: dict[str, BlockingRule] = {
    "block_ssn": BlockingRule("SSN", key=lambda: _c("ssn")),
    "block_ssn_clean": BlockingRule("SSNClean", key=lambda: S.clean_ssn("ssn")),
    "block_first_ssn": BlockingRule(
        "FirstSSN", key=lambda: S.join_key(_c("ssn"), _c("first_name"))
    ),
    "block_last_ssn": BlockingRule("LastSSN", key=lambda: S.join_key(_c("ssn"), _c("last_name"))),
    "block_email": BlockingRule("Email", key=lambda: _c("email")),
    "block_email_clean": BlockingRule("EmailClean", key=lambda: S.clean_email("email")),
    "block_email_clean_ssn": BlockingRule(
        "EmailCleanSSN", key=lambda: S.join_key(S.clean_email("email"), _c("ssn"))
    ),
    "block_phone": BlockingRule("Phone", key=lambda: _c("phone")),
    "block_phone_clean": BlockingRule("PhoneClean", key=lambda: S.clean_phone("phone")),
    "block_phone_clean_split": BlockingRule(
        "PhoneCleanSplit", keys=lambda: S.phone_pieces("phone", "phone2")
    ),
    "block_first_dob": BlockingRule(
        "FirstDOB", key=lambda: S.join_key(_c("first_name"), _c("dob"))
    ),
    "block_last_dob": BlockingRule("LastDOB", key=lambda: S.join_key(_c("last_name"), _c("dob"))),
    "block_last_dob_year": BlockingRule(
        "LastDOBYear", key=lambda: S.join_key(_c("last_name"), S.birth_year("dob"))
    ),
    "block_last_dob_year_gender": BlockingRule(
        "LastDOBYearGender",
        key=lambda: S.join_key(_c("last_name"), S.birth_year("dob"), S.gender_key("gender")),
    ),
    "block_dob_filtered": BlockingRule(
        "DOBFiltered",
        key=lambda: _c("dob"),
        key_name="dob",
        fields=("first_name", "last_name", "address1", *_letters("first_name", "last_name", "address1")),
        predicate=lambda a, b: near(a, b, "first_name", 3) | near(a, b, "last_name", 3) | near(a, b, "address1", 3),
    ),
    "block_dob_filtered2": BlockingRule(
        "DOBFiltered2",
        key=lambda: _c("dob"),
        key_name="dob",
        fields=("first_name", "last_name", "ssn", *_NAME_LETTERS),
        predicate=_all_lev_or_missing(("first_name", "last_name", "ssn"), 3, _NAME_LETTERS),
    ),
    "block_first_dob_similar": BlockingRule(
        "FirstDOBSimilar",
        key=lambda: _c("dob"),
        key_name="dob",
        eligible=lambda s: s("first_name").isNotNull(),
        fields=("first_name", "ssn", *_letters("first_name")),
        predicate=lambda a, b: near(a, b, "first_name", 2)
        & (a("first_name") != b("first_name"))
        & edit_within_or_missing(a("ssn"), b("ssn"), 2),
        close=(("ssn", 2), ("first_name", 2)),
    ),
    "block_name_dob": BlockingRule(
        "NameDOB",
        keys=_name_dob_keys,
        fields=("first_name", "last_name"),
        predicate=lambda a, b: differs(a("first_name"), b("first_name"))
        & differs(a("last_name"), b("last_name")),
    ),
    "block_last_first": BlockingRule(
        "LastFirst", key=lambda: S.join_key(_c("last_name"), _c("first_name")), key_name="last_first"
    ),
    "block_last_first_filtered": BlockingRule(
        "LastFirstFiltered",
        key=lambda: S.join_key(_c("last_name"), _c("first_name")),
        key_name="last_first",
        fields=("ssn", "dob"),
        predicate=_ham_ssn_dob,
    ),
    "block_phonetic_name": BlockingRule(
        "SoundexLastFirstFilteredBlocker",
        key=lambda: S.join_key(S.phonetic_code("last_name"), S.phonetic_code("first_name")),
        eligible=lambda s: s("last_name").isNotNull() & s("first_name").isNotNull(),
        fields=("first_name", "last_name", "ssn", "dob"),
        predicate=lambda a, b: (
            (a("first_name") != b("first_name")) | (a("last_name") != b("last_name"))
        )
        & _ham_ssn_dob(a, b),
    ),
    "block_last_zip": BlockingRule("LastZip", key=lambda: S.join_key(_c("last_name"), _c("zip"))),
    "block_first_address": BlockingRule(
        "FirstAddressFiltered",
        key=lambda: S.join_key(_c("first_name"), S.clean_address("address1")),
    ),
    "block_first_mrn": BlockingRule("FirstMRN", keys=_mrn_keys, key_name="mrn_band_first"),
    "block_first_mrn_filtered": BlockingRule(
        "FirstMRNFiltered",
        keys=_mrn_keys,
        key_name="mrn_band_first",
        fields=("ssn", "dob"),
        predicate=_all_lev_or_missing(("ssn", "dob"), 2),
    ),
    "block_maiden": BlockingRule(
        "MothersMaidenName", key=lambda: _c("mothers_maiden_name"), key_name="maiden"
    ),
    "block_maiden_filtered": BlockingRule(
        "MothersMaidenNameFiltered",
        key=lambda: _c("mothers_maiden_name"),
        key_name="maiden",
        fields=("first_name", "last_name", "ssn", *_NAME_LETTERS),
        predicate=_all_lev_or_missing(("first_name", "last_name", "ssn"), 2, _NAME_LETTERS),
        close=(("ssn", 2), ("last_name", 2), ("first_name", 2)),
    ),
    "block_maiden_filtered2": BlockingRule(
        "MothersMaidenNameFiltered2",
        key=lambda: _c("mothers_maiden_name"),
        key_name="maiden",
        fields=("first_name", "last_name", "ssn", "dob", *_NAME_LETTERS),
        predicate=_all_lev_or_missing(("first_name", "last_name", "ssn", "dob"), 2, _NAME_LETTERS),
        close=(("ssn", 2), ("dob", 2), ("last_name", 2), ("first_name", 2)),
    ),
}

RULES_BY_BLOCKER: dict[str, BlockingRule] = {r.name: r for r in RULES.values()}

REGISTERED_BLOCKERS: tuple[str, ...] = tuple(r.name for r in RULES.values())


def rules_named(blockers) -> list[BlockingRule]:
    """The registered rules with the given blocker names; unknown names (retired rules) are skipped."""
    return [RULES_BY_BLOCKER[b] for b in blockers if b in RULES_BY_BLOCKER]
