"""Run one job over a data folder and write its result.

    python -m kinlink union_candidates /data/people /out/pairs --format parquet
    spark-submit -m kinlink ...   (or any launcher that runs this module on the cluster)
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kinlink.plans import candidates, custom, labels, matching, records
from kinlink.session import configure

MODULES = (candidates, custom, records, labels, matching)


def jobs() -> dict:
    found = {}
    for m in MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__:
                if name not in {"rule_job", "training_rows", "scoring_rows"}:
                    found[name] = fn
    found.update({q: getattr(candidates, q) for q in dir(candidates) if q.startswith("block_")})
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="kinlink", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding patients.parquet, sampled_pairs.parquet, ...")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"kinlink-{args.job}").getOrCreate())
    df = available[args.job](spark, args.data_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
