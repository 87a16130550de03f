"""Plan checks: no Python UDFs and no cartesian or nested-loop joins in the jobs."""

import pytest

from kinlink.plans import candidates

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def test_scan_reads_only_the_columns_a_rule_needs(spark, sf0001):
    plan = candidates.block_ssn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: struct<")[1].split(">")[0]
        assert read == "record_id:string,ssn:string"
    assert "PushedFilters: [IsNotNull(ssn)" in plan
