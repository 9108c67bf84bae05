"""Long-running streaming jobs with file sinks that survive restarts.

Each output is a file sink (exactly-once through its commit log) or a
``foreachBatch`` sink that replaces its own batch's output, with one checkpoint
folder per output.  Stopping a job and starting it again with the same folders
resumes where it stopped, with no lost or repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators import ingest
from roadlens.operators.speed import speed_violations
from roadlens.plans.traffic import OUTPUTS, TRAFFIC_JOB_SQL
from roadlens.sources.sinks import read_csv, write_csv, write_table
from roadlens.streaming.sections import ENDLESS_DELAY_SECONDS, PATIENT_DELAY_SECONDS, end_of_input, section_average_speed_stream
from roadlens.streaming.stops import stopped_vehicle_stream
from roadlens.streaming.words import running_word_count_stream


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def append_to_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = False
) -> StreamingQuery:
    """Append a stream to a file sink at ``path``."""
    return _writer(df, checkpoint, available_now).format(fmt).outputMode("append").option("path", path).start()


def traffic_stream_job(
    lines: DataFrame,
    out_dir: str,
    available_now: bool = False,
    delay_seconds: int = PATIENT_DELAY_SECONDS,
    ended: bool = False,
) -> list[StreamingQuery]:
    """The traffic job on a stream of report lines (line_id, file, line).

    One query validates the lines and lands them, typed, in ``lines``; the others read
    that table.  Bad lines go to ``quarantine``; speed fines, stopped vehicles (arrival
    order) and closed complete zone passes are appended as headerless CSV to
    ``speedfines.csv``, ``accidents.csv`` and ``avgspeedfines.csv``.  Checkpoints
    are under ``out_dir/_checkpoints``.  With ``available_now`` the call returns once
    all lines that have arrived are landed.

    Passes wait ``delay_seconds`` of report time for late reports.  ``ended`` says that
    no more lines will come, which closes all passes that are still open.
    """
    spark = lines.sparkSession

    def append(df: DataFrame, name: str, fmt: str = "csv") -> StreamingQuery:
        checkpoint = f"{out_dir}/_checkpoints/{name.removesuffix('.csv')}"
        return append_to_files(df, f"{out_dir}/{name}", checkpoint, fmt, available_now)

    classified = ingest.classify_lines(lines)
    landing = append(classified, "lines", "parquet")
    if available_now:
        landing.awaitTermination()
    landed = spark.readStream.schema(classified.schema).parquet(f"{out_dir}/lines")
    reports = landed.where("reason IS NULL").withColumnRenamed("line_id", "seq")
    closing = end_of_input(spark, f"{out_dir}/_end", ended)
    passes = section_average_speed_stream(reports, delay_seconds=delay_seconds, closing=closing)
    return [
        landing,
        append(landed.where("reason IS NOT NULL").select(*ingest.REJECT_COLUMNS), "quarantine", "parquet"),
        append(speed_violations(reports), "speedfines.csv"),
        append(stopped_vehicle_stream(reports), "accidents.csv"),
        append(passes, "avgspeedfines.csv"),
    ]


def traffic_replay_job(lines: DataFrame, out_dir: str, progress_dir: str, ended: bool = True) -> None:
    """Run a finished set of report lines, read as the stream ``lines``, through the traffic job.

    All lines count, however late, and passes that are open when the input ends are
    complete results too.  Progress, state and the results so far are kept in
    ``progress_dir``: a job that was stopped goes on from there when it is called again.
    When the input has ``ended``, the three results and the bad lines (``quarantine``) replace
    those of earlier replays in ``out_dir``.
    """
    for query in traffic_stream_job(lines, progress_dir, True, ENDLESS_DELAY_SECONDS, ended):
        query.awaitTermination()
    if ended:
        spark = lines.sparkSession
        for name, schema in OUTPUTS.values():
            write_csv(read_csv(spark, f"{progress_dir}/{name}", schema), f"{out_dir}/{name}")
        write_table(spark.read.parquet(f"{progress_dir}/quarantine"), f"{out_dir}/quarantine")


def running_word_count_stream_job(
    messages: DataFrame, out_dir: str, text: str = "line", available_now: bool = False
) -> StreamingQuery:
    """Append every word occurrence with its running total to Parquet files under
    ``out_dir/counts``; totals and progress are kept in ``out_dir/_checkpoint``."""
    return append_to_files(
        running_word_count_stream(messages, text),
        f"{out_dir}/counts",
        f"{out_dir}/_checkpoint",
        "parquet",
        available_now,
    )


# Reference SQL (DuckDB, tables as views under their names): the traffic job's results with
# each vehicle's stopped windows in line order.

TRAFFIC_REPLAY_JOB_SQL = TRAFFIC_JOB_SQL.replace("ORDER BY time, seq ROWS BETWEEN 3 PRECEDING", "ORDER BY seq ROWS BETWEEN 3 PRECEDING")
