"""Run one job: ``python -m strata plans.medallion:batch_event_medallion /data/raw [--out PATH] [--show N]``.

The job is any library function taking (spark, input folder) and returning a
DataFrame; its result is written as Parquet to ``--out`` or printed.  Under
spark-submit the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import importlib

from strata.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument("job", help="module:function under strata, e.g. plans.orders:daily_order_revenue")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    fn = getattr(importlib.import_module(f"strata.{module}"), name)
    spark = build_session(app=f"strata {args.job}")
    result = fn(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
