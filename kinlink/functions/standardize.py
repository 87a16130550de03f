"""Column expressions that turn raw person fields into the values blocking and comparison read.

Every function takes and returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation. NULL in gives NULL out. Nothing is trimmed or case-folded unless said.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SSN values that are not a person's number once dashes are removed.
SSN_PLACEHOLDERS = ("123456789",)

# Phone values that are not a person's number once dashes are removed.
PHONE_PLACEHOLDERS = ("1234567890", "0123456789")

# Street addresses that say the address is unknown.
ADDRESS_PLACEHOLDERS = ("UNK", "UNKNOWN", "UNDOMICILED", "UNABLE TO OBTAIN", "HOMELESS")

# Aliases that name nobody.
ALIAS_PLACEHOLDERS = ("JOHN DOE", "JANE DOE", "PATIENTNOTFOUND")

# Separator of two phone numbers kept in one field.
PHONE_SEPARATOR = "^^"

# Refined Soundex: the digit of each letter A to Z, in alphabetical order.
PHONETIC_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PHONETIC_DIGITS = "01360240043788015936020505"

# Width of one medical-record-number bucket in the MRN band rules.
MRN_BUCKET_WIDTH = 5000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _single_character(x: Column) -> Column:
    """True when ``x`` has fewer than two distinct characters ('' included)."""
    return (x == F.lit("")) | x.rlike(r"(?s)^(.)\1*\z")


def strip_dashes(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit("-"), F.lit(""))


def clean_ssn(c: Column | str) -> Column:
    """SSN without dashes; NULL for one repeated character or a placeholder."""
    x = strip_dashes(c)
    return F.when(~_single_character(x) & ~x.isin(*SSN_PLACEHOLDERS), x)


def clean_phone_piece(x: Column) -> Column:
    """One phone number without dashes; NULL for one repeated character or a placeholder."""
    y = strip_dashes(x)
    return F.when(~_single_character(y) & ~y.isin(*PHONE_PLACEHOLDERS), y)


def clean_phone(c: Column | str) -> Column:
    """Phone field without dashes, unsplit: '^^', spaces and brackets stay."""
    return clean_phone_piece(_col(c))


def phone_pieces(*cols: Column | str) -> Column:
    """Distinct usable numbers from the given phone fields, each split on '^^' and cleaned.

    Returns an array (empty when nothing survives); NULL fields contribute nothing.
    """
    parts = [F.coalesce(F.split(_col(c), "\\^\\^"), F.array().cast("array<string>")) for c in cols]
    joined = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.array_distinct(F.array_compact(F.transform(joined, clean_phone_piece)))


def clean_email(c: Column | str) -> Column:
    """Email kept when the text before its first '@' (all of it if none) is over one character."""
    x = _col(c)
    return F.when(F.length(F.substring_index(x, "@", 1)) > 1, x)


def clean_address(c: Column | str) -> Column:
    """Street address, NULL when it is exactly one of the 'unknown' placeholders."""
    x = _col(c)
    return F.when(~x.isin(*ADDRESS_PLACEHOLDERS), x)


def initial(c: Column | str) -> Column:
    """First character; '' stays ''."""
    return F.substring(_col(c), 1, 1)


def birth_year(c: Column | str) -> Column:
    """Third '/'-separated part of a birth date; NULL when absent or empty."""
    return F.nullif(F.split_part(_col(c), F.lit("/"), F.lit(3)), F.lit(""))


def gender_key(c: Column | str) -> Column:
    """Gender initial used as a blocking key: 'U' for '', NULL for NULL."""
    g = initial(c)
    return F.when(g == F.lit(""), F.lit("U")).otherwise(g)


def phonetic_code(c: Column | str) -> Column:
    """Refined Soundex of a name.

    Upper-case the name; '' when it does not start with a letter A-Z; otherwise drop everything
    outside A-Z, map each letter to its digit, collapse runs of one digit and put the first
    letter in front.
    """
    u = F.upper(_col(c))
    letters = F.regexp_replace(u, "[^A-Z]", "")
    digits = F.translate(letters, PHONETIC_ALPHABET, PHONETIC_DIGITS)
    collapsed = F.regexp_replace(digits, "(\\d)\\1+", "$1")
    return F.when(u.isNull(), F.lit(None).cast("string")).when(
        ~u.rlike("^[A-Z]"), F.lit("")
    ).otherwise(F.concat(F.substring(u, 1, 1), collapsed))


def mrn_number(c: Column | str) -> Column:
    """Medical record number as a 64-bit integer when it is 1 to 18 ASCII digits, else NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^[0-9]{1,18}\z"), x.cast("bigint"))


def mrn_buckets(c: Column | str, width: int = MRN_BUCKET_WIDTH) -> Column:
    """The buckets b - 1, b and b + 1 of an MRN, b = floor(mrn / width); NULL when unusable."""
    b = F.call_function("div", mrn_number(c), F.lit(width))
    return F.when(b.isNotNull(), F.sequence(b - 1, b + 1))


def name_tokens(first: Column | str, last: Column | str, alias: Column | str) -> Column:
    """Distinct name tokens: first and last name whole, plus the words of a real alias.

    The alias is split on each single space; empty words are dropped.
    """
    a = _col(alias)
    words = F.when(a.isNotNull() & ~a.isin(*ALIAS_PLACEHOLDERS), F.split(a, " ")).otherwise(
        F.array().cast("array<string>")
    )
    tokens = F.concat(F.array(_col(first), _col(last)), words)
    return F.array_distinct(F.filter(tokens, lambda t: t.isNotNull() & (t != F.lit(""))))


def join_key(*parts: Column) -> Column:
    """Key parts joined with '_'; NULL when any part is NULL (so the row is not eligible)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(p)
    return F.concat(*pieces)
