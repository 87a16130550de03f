"""kinlink: find records of the same person in large tables of dirty person records.

The library is a set of Spark DataFrame jobs:

* ``functions``  - column expressions that standardise identifiers and compare values;
* ``operators``  - table-to-table operators: blocking rules, pair features, label
  history, review queues, metrics and the random-forest matcher;
* ``sources``    - loading, backing up and restoring the tables the jobs keep;
* ``plans``      - end-to-end jobs over a folder of tables, one per question asked;
* ``streaming``  - the same bookkeeping done incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
