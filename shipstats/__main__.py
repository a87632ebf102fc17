"""Run one query by name: ``python -m shipstats QUERY DATA_DIR [--out PATH] [--format parquet|csv]``.

Also usable with ``spark-submit``; the session comes from the submit settings.
Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shipstats.plans import jobs


def available() -> list[str]:
    """Names of the query functions taking (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        params = list(sig.parameters)
        returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] \
                and returns_frame:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shipstats", description="Run a shipment analytics query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir", help="folder holding freight_orders.parquet, lanes.parquet, service_modes.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shipstats-{args.query}").getOrCreate()
    df = getattr(jobs, args.query)(spark, args.data_dir)
    if args.out and args.format == "csv":
        df.write.mode("overwrite").option("header", "true").csv(args.out)
    elif args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
