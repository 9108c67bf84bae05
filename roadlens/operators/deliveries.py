"""Deliveries of report files: which lines came together, and which files were sent again.

In line_id order over the whole table, a delivery is a maximal run of lines of one
file.  Lines are windowed in blocks of bounded size; a table with one row per block
tells where the delivery began that reaches into the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.reports import reject_reason
from roadlens.operators.ingest import PARSE_REPORTS_SQL

# Line numbers per block: no task sorts more lines than this at a time.
BLOCK_LINES = 1_000_000
# A SHA-256 digest is cut into pieces of 15 hexadecimal digits, which fit a BIGINT.
_PIECES = [f"digest{i}" for i in range(4)]


def with_deliveries(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``lines`` (line_id, file, line) with first_line_id, the least line_id of the line's
    delivery, and place, the line's position in it (from 0).  line_id must be unique."""
    blocks = lines.select("line_id", "file", "line", F.floor(F.col("line_id") / block_lines).alias("block"))
    here = Window.partitionBy("block").orderBy("line_id")
    changed = F.lag("file").over(here) != F.col("file")
    marked = blocks.withColumn("row", F.row_number().over(here).cast("bigint")).withColumn("changed", changed)
    opened = F.when(F.col("changed"), F.struct("line_id", "row"))

    # One row per block, so that a single task can put them in order.
    in_order = Window.partitionBy(F.lit(0)).orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    start = lambda line_id, row: F.struct(line_id.alias("line_id"), (F.col("rows_before") + row).alias("row"))
    heads = (
        marked.groupBy("block")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("line_id").alias("first_line"),
            F.min_by("file", "line_id").alias("first_file"),
            F.max_by("file", "line_id").alias("last_file"),
            F.max(opened).alias("opened"),
        )
        .withColumn("rows_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("continues", F.lag("last_file").over(in_order).eqNullSafe(F.col("first_file")))
        .withColumn("first", F.when(~F.col("continues"), start(F.col("first_line"), F.lit(1))))
        .withColumn("latest", F.when(F.col("opened").isNotNull(), start(F.col("opened.line_id"), F.col("opened.row"))).otherwise(F.col("first")))
        .select("block", "rows_before", F.coalesce("first", F.last("latest", True).over(before)).alias("head"))
    )
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = marked.withColumn("opened", F.last(opened, True).over(so_far)).join(heads, "block")
    here_opened = F.col("opened").isNotNull()
    return located.select(
        "line_id",
        "file",
        "line",
        F.when(here_opened, F.col("opened.line_id")).otherwise(F.col("head.line_id")).alias("first_line_id"),
        F.when(here_opened, F.col("row") - F.col("opened.row"))
        .otherwise(F.col("rows_before") + F.col("row") - F.col("head.row"))
        .alias("place"),
    )


def _digest(place: Column, line: Column) -> list[Column]:
    """Aggregates that are equal for equal lines at equal places, whatever order rows are read in."""
    sha = F.sha2(F.concat(place.cast("string"), F.lit(","), line), 256)
    return [F.bit_xor(F.conv(F.substring(sha, 15 * i + 1, 15), 16, 10).cast("bigint")).alias(p) for i, p in enumerate(_PIECES)]


def deliveries(delivered: DataFrame) -> DataFrame:
    """One row per delivery of ``with_deliveries``: first_line_id, file, lines, reports (its valid
    lines), and repeat_of, the earliest delivery of the same file with the same lines in the same order.

    Deliveries are compared by their number of lines and 240 bits of SHA-256 digests.
    """
    listed = delivered.groupBy("first_line_id", "file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reject_reason(F.col("line")).isNull()).alias("reports"),
        *_digest(F.col("place"), F.col("line")),
    )
    same = ["file", "lines", *_PIECES]
    earliest = listed.groupBy(*same).agg(F.min("first_line_id").alias("earliest"))
    repeat_of = F.when(F.col("earliest") < F.col("first_line_id"), F.col("earliest")).alias("repeat_of")
    return listed.join(earliest, same).select("first_line_id", "file", "lines", "reports", repeat_of)


# Reference SQL (DuckDB, tables as views under their names): whole deliveries compared as lists.

REPORT_DELIVERIES_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN file = lag(file) OVER (ORDER BY line_id) THEN 0 ELSE 1 END AS new FROM report_lines
), g AS (
  SELECT *, sum(new) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS delivery FROM b
), valid AS ({PARSE_REPORTS_SQL}),
d AS (
  SELECT min(g.line_id) AS first_line_id, g.file, count(*) AS lines, count(valid.line_id) AS reports,
         list(g.line ORDER BY g.line_id) AS content
  FROM g LEFT JOIN valid USING (line_id) GROUP BY delivery, g.file
), e AS (
  SELECT *, min(first_line_id) OVER (PARTITION BY file, content) AS earliest FROM d
)
SELECT first_line_id, file, lines, reports, CASE WHEN earliest < first_line_id THEN earliest END AS repeat_of FROM e
"""
