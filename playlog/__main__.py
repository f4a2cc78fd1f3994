"""Run the report job: ``python -m playlog --input PATH --output ROOT --mode both``.

``--input`` is a Parquet table of raw play lines (``feed_file, line_no,
line``) or, with ``--tsv``, a folder of tab-separated play files. Reports are
written under ``ROOT/text`` and ``ROOT/df``; the job fails rather than
overwrite an existing report folder. The Spark session takes its settings
from the environment (``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .plans.jobs import MODES, run_report_job
from .sources.lines import read_text_lines
from .workspace import use_utc


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playlog", description="Write the play-log reports.")
    parser.add_argument("--input", required=True, help="raw play lines (Parquet table) or, with --tsv, TSV files")
    parser.add_argument("--output", required=True, help="output root for the report folders")
    parser.add_argument("--mode", choices=sorted(MODES), default="parquet", help="text, parquet or both")
    parser.add_argument("--tsv", action="store_true", help="the input is a folder of TSV play files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("playlog-reports").getOrCreate()
    use_utc(spark)
    if args.tsv:
        # Plain files carry no line numbers; each physical line is its own row.
        lines = read_text_lines(spark, args.input).withColumn("line_no", F.monotonically_increasing_id())
    else:
        lines = spark.read.parquet(args.input)
    for row in run_report_job(spark, lines, args.output, args.mode).collect():
        print(f"{row.format}\t{row.report}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
