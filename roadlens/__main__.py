"""Command-line entry: run the jobs on text files, e.g. with spark-submit.

    python -m roadlens traffic INPUT OUT [--on-bad quarantine|fail]
    python -m roadlens wordcount INPUT OUT
    python -m roadlens wordcount-stream INPUT_DIR OUT [--once]
    python -m roadlens traffic-stream INPUT_DIR OUT [--once]

INPUT is a text file or folder of comma-separated report lines (traffic) or of
plain text (word count).  The streaming word count reads text files as they land
in INPUT_DIR and merges the changed totals into the table OUT/totals after every
micro-batch; its checkpoint is OUT/_checkpoint.  The streaming traffic job reads
report files as they land and appends the three results (and the quarantine)
under OUT, with checkpoints under OUT/_checkpoints.  ``--once`` processes what has
landed and stops; run it again to resume.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("roadlens").config("spark.sql.session.timeZone", "UTC").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("traffic", help="speed fines, stopped vehicles and section average speeds")
    t.add_argument("input")
    t.add_argument("out")
    t.add_argument("--on-bad", choices=["quarantine", "fail"], default="quarantine")
    w = sub.add_parser("wordcount", help="occurrences of every word")
    w.add_argument("input")
    w.add_argument("out")
    s = sub.add_parser("wordcount-stream", help="running word totals over text files as they land")
    s.add_argument("input")
    s.add_argument("out")
    s.add_argument("--once", action="store_true", help="process what has landed, then stop")
    ts = sub.add_parser("traffic-stream", help="the traffic job over report files as they land")
    ts.add_argument("input")
    ts.add_argument("out")
    ts.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)

    from roadlens.plans import traffic, wordcount
    from roadlens.sources.lines import read_lines, read_lines_stream, with_arrival_id
    from roadlens.streaming.jobs import traffic_stream_job
    from roadlens.streaming.words import word_count_stream, word_totals

    spark = _session()
    if args.command == "traffic":
        traffic.traffic_job(read_lines(spark, args.input), args.out, on_bad=args.on_bad)
    elif args.command == "wordcount":
        wordcount.word_count_job(read_lines(spark, args.input), args.out)
    elif args.command == "traffic-stream":
        lines = with_arrival_id(read_lines_stream(spark, args.input))
        for query in traffic_stream_job(lines, args.out, available_now=args.once):
            query.awaitTermination()
    else:
        writer = (
            word_count_stream(read_lines_stream(spark, args.input))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{args.out}/_checkpoint")
            .foreachBatch(word_totals(f"{args.out}/totals").put)
        )
        if args.once:
            writer = writer.trigger(availableNow=True)
        writer.start().awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
