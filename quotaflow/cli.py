"""Run one job from the command line and write its result as Parquet.

    python -m quotaflow.cli team_sales_by_month /data/tables /data/out/team_sales

Jobs are the ``(spark, tables_folder)`` functions of the ``quotaflow.plans``
modules.  The session comes from ``build_session``; cluster settings
(master, ``spark.checkpoint.dir``, shuffle partitions) come from
``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from quotaflow.plans import audits, ingest, master, repair, reports, sales, targets
from quotaflow.session import build_session

JOB_MODULES = (sales, audits, targets, reports, repair, master, ingest)


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules whose first two parameters are (spark, base)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one quotaflow job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables", help="folder holding the stored tables as <table>.parquet")
    parser.add_argument("out", help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    spark = build_session()
    jobs()[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
