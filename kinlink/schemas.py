"""Fixed schemas of the tables the jobs read and write.

Person records are all text: dates, numbers and codes are kept exactly as extracted and are
parsed only where a rule or feature needs a number, so nothing is lost on load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a person record, in file order.
RECORD_COLUMNS = (
    "record_id",
    "last_name",
    "first_name",
    "middle_name",
    "suffix",
    "dob",
    "gender",
    "ssn",
    "address1",
    "address2",
    "zip",
    "mothers_maiden_name",
    "mrn",
    "city",
    "state",
    "phone",
    "phone2",
    "email",
    "alias_name",
)

RECORD_FIELDS = RECORD_COLUMNS[1:]

RECORDS = T.StructType([T.StructField(c, T.StringType(), c != "record_id") for c in RECORD_COLUMNS])

CANDIDATES = T.StructType(
    [
        T.StructField("blocker", T.StringType(), False),
        T.StructField("id1", T.StringType(), False),
        T.StructField("id2", T.StringType(), False),
        T.StructField("ts", T.TimestampNTZType(), False),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("batch", T.StringType(), False),
        T.StructField("id1", T.StringType(), False),
        T.StructField("id2", T.StringType(), False),
        T.StructField("valid", T.BooleanType(), False),
        T.StructField("ts", T.TimestampNTZType(), False),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("id1", T.StringType(), False),
        T.StructField("id2", T.StringType(), False),
        T.StructField("label", T.DoubleType(), False),
        T.StructField("prediction", T.DoubleType(), False),
        T.StructField("ts", T.TimestampNTZType(), False),
    ]
)

RULE_RUNS = T.StructType(
    [
        T.StructField("blocker", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType(), False),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("ts", T.TimestampNTZType(), False),
        T.StructField("features", T.StringType(), False),
        T.StructField("blockers", T.ArrayType(T.StringType()), False),
        T.StructField("batches", T.ArrayType(T.StringType()), False),
        T.StructField("trees", T.IntegerType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("f1", T.DoubleType(), False),
        T.StructField("precision", T.DoubleType(), False),
        T.StructField("recall", T.DoubleType(), False),
    ]
)

MATCH_RUNS = T.StructType(
    [
        T.StructField("run", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("blockers", T.ArrayType(T.StringType()), False),
        T.StructField("ts", T.TimestampNTZType(), False),
        T.StructField("f1", T.DoubleType(), True),
        T.StructField("precision", T.DoubleType(), True),
        T.StructField("recall", T.DoubleType(), True),
    ]
)

MATCHES = T.StructType(
    [
        T.StructField("id1", T.StringType(), False),
        T.StructField("id2", T.StringType(), False),
        T.StructField("prediction", T.DoubleType(), False),
    ]
)

# The match lists of several runs in one table.
MATCH_LISTS = T.StructType(
    [
        T.StructField("run", T.StringType(), False),
        T.StructField("id1", T.StringType(), False),
        T.StructField("id2", T.StringType(), False),
    ]
)

# Manifest of stored full candidate sets: a rule's set counts as stored once listed here, for the
# records whose digest stands beside it.
CANDIDATE_SETS = T.StructType(
    [
        T.StructField("blocker", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("records", T.StringType(), True),
        T.StructField("ts", T.TimestampNTZType(), False),
    ]
)
