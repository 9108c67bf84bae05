"""Land delivered files of report lines once, even when they are sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.deliveries import BLOCK_LINES, deliveries, with_deliveries
from roadlens.plans.traffic import land_report_lines
from roadlens.sources.sinks import write_table


def land_report_files(lines: DataFrame, out_dir: str, block_lines: int = BLOCK_LINES) -> None:
    """Write under ``out_dir``, replacing an earlier result:

    - ``deliveries``: every delivery, with the earlier one that it repeats, if any;
    - ``landed``: the lines of all deliveries that repeat none, as typed reports and
      quarantined lines (see ``roadlens.plans.traffic.land_report_lines``).

    A file that comes again with other lines is landed again.
    """
    delivered = with_deliveries(lines, block_lines)
    write_table(deliveries(delivered), f"{out_dir}/deliveries")
    repeats = read_deliveries(lines.sparkSession, out_dir).where("repeat_of is not null").select("first_line_id")
    land_report_lines(delivered.join(repeats, "first_line_id", "left_anti").select("line_id", "file", "line"), f"{out_dir}/landed")


def read_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/deliveries")
