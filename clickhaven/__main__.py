"""Run one job from the command line.

    python -m clickhaven plans.traffic:traffic_multidim /data/tables --output /data/reports/multidim
    spark-submit --py-files clickhaven.zip clickhaven/__main__.py plans.orders:hop_orders /data/tables --show 20

The job is ``<module>:<function>`` below the package; it is called with the session and
the table folder, and its result is written as Parquet (``--output``) or printed.
"""

from __future__ import annotations

import argparse
import importlib

from clickhaven.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickhaven", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function below clickhaven, e.g. plans.traffic:page_stats")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--output", help="write the result as Parquet to this path (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"clickhaven.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
