"""Per-key ordered sequences that stay balanced when one key is huge.

Several traffic results read each vehicle's reports in order: sliding windows of
four reports, passes split at time gaps, runs of equal positions, prefix maxima.
The plain formulation, ``Window.partitionBy('vid')``, sends every report of a
vehicle to one task.  Here one vehicle id (0) is shared by many units and may hold
a large share of all rows, so a key with more than ``target_rows`` rows is cut
into buckets: contiguous ranges of its order that hold about ``target_rows`` rows
each.  Rows are then windowed per (key, bucket), and the few rows that a window
needs from a neighbouring bucket are exchanged through a small table of bucket
edges (at most ``2 m`` rows per bucket for a lookahead/lookbehind of ``m``).

Buckets are a monotone function of the order, so (bucket, row number in bucket)
orders rows exactly as the global order does.  Rows of ordinary keys always take
the plain per-key window (one shuffle, one sort); only the rows of hot keys go
through buckets and edges, and the two parts are put together with a union.

Two orders are supported: ``"time"`` orders a key's rows by (time, seq) and
``"seq"`` by seq alone (arrival order).  Rows that tie on the order are identical
copies, so the choice between them never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is split into buckets of about this size.
TARGET_ROWS = 2_000_000
# Hot-key parameters are broadcast when there are at most this many hot keys;
# beyond that they are joined with a shuffle.
BROADCAST_KEYS = 200_000

BUCKET = "_bkt"
# True on the rows of split (hot) keys; only they ever need values across buckets.
HOT = "_hot"
ROWNUM = "_rn"
ROWCOUNT = "_cnt"
_SHIFT = 1 << 31

ORDERS = {"time": ["time", "seq"], "seq": ["seq"]}


@dataclass(frozen=True)
class Layout:
    """How a DataFrame's rows are grouped for ordered processing."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    split: bool

    @property
    def window(self) -> Window:
        """Rows of one key (or one bucket of a hot key) in order."""
        parts = [*self.keys, BUCKET] if self.split else list(self.keys)
        return Window.partitionBy(*parts).orderBy(*self.order)

    @property
    def group(self) -> Window:
        parts = [*self.keys, BUCKET] if self.split else list(self.keys)
        return Window.partitionBy(*parts)


def _idiv(a: Column, b: Column) -> Column:
    """Floor division; monotone in ``a``, which is all bucketing needs."""
    return F.floor(a / b).cast("bigint")


def layout(
    df: DataFrame,
    keys: Sequence[str],
    by: str = "time",
    target_rows: int = TARGET_ROWS,
    broadcast_keys: int = BROADCAST_KEYS,
) -> tuple[DataFrame, Layout]:
    """Find hot keys and add the bucket column for ordered processing.

    Runs one aggregation over ``df`` to count rows per key.  Returns ``df`` with a
    ``_bkt`` column (0 for ordinary keys) and the layout to pass to the other
    functions of this module.  The parameters of up to ``broadcast_keys`` hot keys
    are brought to the driver and broadcast; with more hot keys they are joined
    with a shuffle instead.
    """
    keys = tuple(keys)
    order = tuple(ORDERS[by])
    stats = (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("time").alias("_t0"),
            F.max("time").alias("_t1"),
            F.min("seq").alias("_s0"),
            F.max("seq").alias("_s1"),
        )
        .where(F.col("_n") > target_rows)
    )
    # At most broadcast_keys + 1 rows come back: enough to tell whether the hot
    # keys fit in a broadcast, never more.
    found = stats.limit(broadcast_keys + 1).collect()
    if not found:
        return df.withColumn(BUCKET, F.lit(0).cast("bigint")), Layout(keys, order, False)
    if len(found) <= broadcast_keys:
        stats = F.broadcast(df.sparkSession.createDataFrame(found, stats.schema))

    pieces = F.ceil(F.col("_n") / F.lit(target_rows))
    seq_span = F.col("_s1") - F.col("_s0") + 1
    seq_width = F.greatest(F.lit(1).cast("bigint"), _idiv(seq_span, pieces))
    if by == "time":
        time_span = F.col("_t1").cast("bigint") - F.col("_t0") + 1
        time_width = F.greatest(F.lit(1).cast("bigint"), _idiv(time_span, pieces))
        # A key with more pieces than seconds gets one bucket per second, cut
        # further by seq ranges; (time, seq range) is still monotone in (time, seq).
        fine = pieces > time_span
    else:
        time_width = F.lit(None).cast("bigint")
        fine = F.lit(True)
    params = stats.select(
        *keys,
        F.col("_t0"),
        F.col("_s0"),
        time_width.alias("_tw"),
        seq_width.alias("_sw"),
        fine.alias("_fine"),
    )
    joined = df.join(params, list(keys), "left")
    seq_part = _idiv(F.col("seq") - F.col("_s0"), F.col("_sw"))
    if by == "time":
        time_part = _idiv(F.col("time").cast("bigint") - F.col("_t0"), F.col("_tw"))
        bucket = time_part * F.lit(_SHIFT) + F.when(F.col("_fine"), seq_part).otherwise(F.lit(0))
    else:
        bucket = seq_part
    out = joined.withColumn(BUCKET, F.coalesce(bucket, F.lit(0).cast("bigint"))).withColumn(
        HOT, F.col("_sw").isNotNull()
    )
    return out.drop("_t0", "_s0", "_tw", "_sw", "_fine"), Layout(keys, order, True)


def layout_columns(lay: Layout) -> list[str]:
    """The columns ``layout`` adds, to keep when reusing a laid-out DataFrame."""
    return [BUCKET, HOT] if lay.split else [BUCKET]


def prev_name(col: str, j: int = 1) -> str:
    return f"prev{j}_{col}"


def next_name(col: str, j: int = 1) -> str:
    return f"next{j}_{col}"


def _neighbors(
    df: DataFrame,
    lay: Layout,
    cols: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``prev{j}_{c}`` / ``next{j}_{c}``: column ``c`` of the row ``j`` places
    before / after in the key's order (null at the key's ends).

    Equal to ``lag``/``lead`` over ``Window.partitionBy(keys).orderBy(order)``.
    For a split layout also adds ``_rn`` and ``_cnt``, the row's number and the
    row count of its bucket.
    """
    w = lay.window
    own = [F.row_number().over(w).alias(ROWNUM), F.count(F.lit(1)).over(lay.group).alias(ROWCOUNT)]
    if not lay.split:
        own = []
    own += [F.lag(c, j).over(w).alias(prev_name(c, j)) for c in cols for j in range(1, before + 1)]
    own += [F.lead(c, j).over(w).alias(next_name(c, j)) for c in cols for j in range(1, after + 1)]
    t = df.select("*", *own)
    if not lay.split:
        return t

    # Rows near either end of a bucket of a hot key, renumbered across buckets:
    # their lag/lead there reaches into the neighbouring buckets.  An ordinary key
    # is a single bucket, so its in-bucket values are already final.
    m = max(before, after)
    keys = list(lay.keys)
    near_edge = (F.col(ROWNUM) <= m) | (F.col(ROWNUM) > F.col(ROWCOUNT) - m)
    edges = t.where(F.col(HOT) & near_edge).select(*keys, BUCKET, ROWNUM, ROWCOUNT, *cols)
    ew = Window.partitionBy(*keys).orderBy(BUCKET, ROWNUM)
    vals = [F.lag(c, j).over(ew).alias("_e" + prev_name(c, j)) for c in cols for j in range(1, before + 1)]
    vals += [F.lead(c, j).over(ew).alias("_e" + next_name(c, j)) for c in cols for j in range(1, after + 1)]
    edge_vals = (
        edges.select(*keys, BUCKET, ROWNUM, ROWCOUNT, *vals)
        .where((F.col(ROWNUM) <= before) | (F.col(ROWNUM) > F.col(ROWCOUNT) - after))
        .drop(ROWCOUNT)
    )
    joined = t.join(edge_vals.hint("shuffle_hash"), [*keys, BUCKET, ROWNUM], "left")
    fixed = []
    for c in cols:
        for j in range(1, before + 1):
            n = prev_name(c, j)
            fixed.append(F.when(F.col(ROWNUM) > j, F.col(n)).otherwise(F.col("_e" + n)).alias(n))
        for j in range(1, after + 1):
            n = next_name(c, j)
            fixed.append(
                F.when(F.col(ROWNUM) + j <= F.col(ROWCOUNT), F.col(n)).otherwise(F.col("_e" + n)).alias(n)
            )
    names = {prev_name(c, j) for c in cols for j in range(1, before + 1)}
    names |= {next_name(c, j) for c in cols for j in range(1, after + 1)}
    keep = [c for c in t.columns if c not in names]
    return joined.select(*keep, *fixed)


SEGMENT_BUCKET = "_sb"
SEGMENT_ROW = "_sr"
# Flags of a segment's first and last row.
FIRST = "_first"
FINAL = "_final"


def _segments(
    df: DataFrame,
    lay: Layout,
    cols: Sequence[str],
    starts: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
) -> DataFrame:
    """Cut each key's ordered rows into maximal segments and label every row with
    its segment (columns ``_sb``, ``_sr``; unique per key), and flag each
    segment's first and last row (``_first``, ``_final``).

    ``starts(cur, prev)`` says whether a row opens a new segment given accessors
    for its own columns and the previous row's ``cols``; the key's first row always
    opens one.  Grouping by (keys, ``_sb``, ``_sr``) then aggregates segments with
    partial aggregation, however long a segment is; a first or last row's value
    is ``max(when(_first, value))``, which a hash aggregation can compute.
    """
    cols = list(dict.fromkeys(["seq", *cols]))
    t = _neighbors(df, lay, cols, before=1, after=1)
    start = F.col(prev_name("seq")).isNull() | starts(F.col, lambda c: F.col(prev_name(c)))
    # A row is last when the next row would open a segment, judged the same way.
    final = F.col(next_name("seq")).isNull() | starts(lambda c: F.col(next_name(c)), F.col)
    t = t.withColumn(FIRST, start).withColumn(FINAL, final)
    neighbours = [prev_name(c) for c in cols] + [next_name(c) for c in cols]
    # A range frame takes in the rows that tie on the order, which are identical
    # copies: only the first of them can open a segment, so all of them land in
    # the same segment whichever way a sort lists them, and the frame needs no
    # sort beyond the one the neighbours already used.
    w = lay.window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if not lay.split:
        t = t.withColumn(SEGMENT_BUCKET, F.lit(0).cast("bigint")).withColumn(
            SEGMENT_ROW, F.sum(F.col(FIRST).cast("bigint")).over(w)
        )
        return t.drop(*neighbours)

    keys = list(lay.keys)
    t = t.withColumn("_open", F.max(F.when(F.col(FIRST), F.col(ROWNUM))).over(w))
    # Segments of a hot key that began in an earlier bucket: carry the last start
    # forward.  An ordinary key's first row always opens a segment.
    per_bucket = (
        t.where(F.col(HOT)).groupBy(*keys, BUCKET).agg(F.max(F.when(F.col(FIRST), F.col(ROWNUM))).alias("_bl"))
    )
    bw = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys,
        BUCKET,
        F.last(F.when(F.col("_bl").isNotNull(), F.struct(F.col(BUCKET).alias("b"), F.col("_bl").alias("r"))), True)
        .over(bw)
        .alias("_carry"),
    )
    t = t.join(carry.hint("shuffle_hash"), [*keys, BUCKET], "left")
    t = t.withColumn(
        SEGMENT_BUCKET, F.when(F.col("_open").isNotNull(), F.col(BUCKET)).otherwise(F.col("_carry.b"))
    ).withColumn(SEGMENT_ROW, F.coalesce(F.col("_open"), F.col("_carry.r")).cast("bigint"))
    return t.drop("_open", "_carry", *neighbours)


def first_of(col: str) -> Column:
    """Aggregate: ``col`` of the segment's first row (after ``with_segments``)."""
    return F.max(F.when(F.col(FIRST), F.col(col)))


def final_of(col: str) -> Column:
    """Aggregate: ``col`` of the segment's last row (after ``with_segments``)."""
    return F.max(F.when(F.col(FINAL), F.col(col)))


def _max_before(df: DataFrame, lay: Layout, value: str, out: str, first_flag: str | None = None) -> DataFrame:
    (order,) = lay.order
    w = lay.window.rangeBetween(Window.unboundedPreceding, -1)
    t = df.withColumn(out, F.max(value).over(w))
    if first_flag:
        # Rows with equal order values share a bucket, so the row before within
        # the bucket tells whether this row's order value is new.
        t = t.withColumn(first_flag, F.coalesce(F.lag(order).over(lay.window) != F.col(order), F.lit(True)))
    if not lay.split:
        return t
    keys = list(lay.keys)
    per_bucket = t.where(F.col(HOT)).groupBy(*keys, BUCKET).agg(F.max(value).alias("_bm"))
    bw = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, BUCKET, F.max("_bm").over(bw).alias("_carry"))
    t = t.join(carry.hint("shuffle_hash"), [*keys, BUCKET], "left")
    return t.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_carry")


def _plain(lay: Layout) -> Layout:
    return Layout(lay.keys, lay.order, False)


def _by_heat(df: DataFrame, lay: Layout, run) -> DataFrame:
    """Run ``run(part, layout)`` on the rows of ordinary keys with the plain
    per-key layout and on the rows of hot keys with the bucketed one, and put the
    two together.  Ordinary keys thus never pay for the bucket edges."""
    if not lay.split:
        return run(df, lay)
    cold = run(df.where(~F.col(HOT)), _plain(lay))
    hot = run(df.where(F.col(HOT)), lay).drop(ROWNUM, ROWCOUNT)
    return cold.unionByName(hot)


def with_neighbors(
    df: DataFrame,
    lay: Layout,
    cols: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``prev{j}_{c}`` / ``next{j}_{c}``: column ``c`` of the row ``j`` places
    before / after in the key's order (null at the key's ends).

    Equal to ``lag``/``lead`` over ``Window.partitionBy(keys).orderBy(order)``.
    """
    return _by_heat(df, lay, lambda part, layout: _neighbors(part, layout, cols, before, after))


def with_segments(
    df: DataFrame,
    lay: Layout,
    cols: Sequence[str],
    starts: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
) -> DataFrame:
    """Cut each key's ordered rows into maximal segments and label every row with
    its segment (columns ``_sb``, ``_sr``; unique per key), and flag each
    segment's first and last row (``_first``, ``_final``).

    ``starts(cur, prev)`` says whether a row opens a new segment given accessors
    for its own columns and the previous row's ``cols``; the key's first row always
    opens one.  Grouping by (keys, ``_sb``, ``_sr``) then aggregates segments with
    partial aggregation, however long a segment is; a first or last row's value
    is ``max(when(_first, value))``, which a hash aggregation can compute.
    """
    return _by_heat(df, lay, lambda part, layout: _segments(part, layout, cols, starts))


def with_max_before(
    df: DataFrame, lay: Layout, value: str, out: str, first_flag: str | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's rows with a strictly
    smaller order value (null when there is none).  Requires a single integer
    order column (the ``"seq"`` order).  ``first_flag`` names an optional column
    that is true on the first of the rows sharing an order value."""
    return _by_heat(df, lay, lambda part, layout: _max_before(part, layout, value, out, first_flag))
