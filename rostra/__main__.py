"""Command line for the production jobs.

    python -m rostra refresh   <data_dir> <warehouse>
    python -m rostra workbooks <landing_folder> <warehouse>

On a cluster: ``spark-submit --py-files rostra.zip rostra/__main__.py refresh ...``
(the executor-side decoder and normaliser are shipped with the tasks either way).

``refresh`` streams newly landed sheet rows of ``<data_dir>`` through bronze,
silver and audit into ``<warehouse>``, rebuilds the gold tables and prints the
stored row counts; ``workbooks`` does the same from newly landed ``.xlsx`` files and
lists the unreadable ones.  Every run is incremental and restartable.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def session() -> SparkSession:
    return (
        SparkSession.builder.appName("rostra")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rostra")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="land new report rows and rebuild gold")
    r.add_argument("data_dir")
    r.add_argument("warehouse")
    w = sub.add_parser("workbooks", help="the same from newly landed workbook files")
    w.add_argument("landing")
    w.add_argument("warehouse")
    args = parser.parse_args(argv)

    spark = session()
    from rostra.streaming import jobs, pipeline

    if args.command == "refresh":
        wh = jobs.refresh_from(spark, args.data_dir, args.warehouse)
        pipeline.stored_row_counts(wh).show(truncate=False)
    elif args.command == "workbooks":
        from rostra.sources import workbooks

        wh = pipeline.refresh_workbooks(spark, workbooks.landed_workbooks(spark, args.landing, streaming=True), args.warehouse)
        pipeline.stored_row_counts(wh).show(truncate=False)
        pipeline.unreadable_workbooks(wh).show(truncate=False)


if __name__ == "__main__":
    main()
