"""Mix document sources to target weights, in words.

Every source is laid out as a stream of words cut into blocks of one fixed length.
The mix has a number of slots per source that matches its target.  Each slot falls
into an output shard at random, so a shard's counts by source are a multinomial draw
given the totals, and no source misses its target by chance.  A pseudorandom
permutation of the source's block indices says which block a slot takes; after the
last block it starts over.  Slots and documents then meet in a join on the block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import WHITE_SPACE, WORD, broadcast_if_small, counted_anew, keep, text_of

#: Weights by the sources' code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Large primes; the multiplier of a source's permutation is one that doesn't divide its block count.
MULTIPLIERS = (1_073_741_789, 805_306_457, 402_653_189)
ROWS_PER_BUCKET = 5_000
SLOTS_PER_CHUNK = 20_000
#: About how many words of the mix an output shard holds.
SHARD_WORDS = 4_000_000


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> DataFrame:
    """Add each source's rank (``sid``) and target to ``sources`` (source, source_size, ...).

    The mix holds ``share`` times all words.  A target stops at ``most`` times its
    source; what is over goes to the others by weight.  With sources ordered by
    their cap per unit of weight, the common level is the largest of (rest of the
    total) / (rest of the weight).  One row per source passes one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = sources.withColumn("sid", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("sid") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "sid")
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        named.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "cap", "level")
    )


def permuted(slot: Column, blocks: Column, shift: Column) -> Column:
    """The block index of a slot: an affine permutation of 0 .. blocks - 1, used again and again."""
    factor = F.lit(MULTIPLIERS[-1])
    for m in reversed(MULTIPLIERS[:-1]):
        factor = F.when((blocks % m != 0) & ((F.lit(m) % blocks).between(blocks / 5, blocks * 4 / 5)), F.lit(m)).otherwise(factor)
    return ((slot % blocks) * (factor % blocks) + shift % blocks) % blocks


def plan_mix(docs: DataFrame, share: float, most: float, weights, block_words: int, shard_words: int, seed: int):
    """Documents with their place in the source's stream, and the slots of the mix."""
    sized = keep(docs.select("doc_id", "source", F.regexp_count(text_of(docs), F.lit(WORD)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    sources = targets(sources, share, most, weights)
    n_blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    sources = keep(
        sources.withColumn("blocks", n_blocks)
        .withColumn("block_len", F.greatest(F.ceil(F.col("source_size") / F.col("blocks")), F.lit(1)))
        .withColumn("slots", F.ceil(F.col("target") / F.col("block_len")))
        .withColumn("shards", F.greatest(F.ceil(F.sum("target").over(Window.partitionBy()) / shard_words), F.lit(1)))
    )
    small = broadcast_if_small(sources.withColumnRenamed("source", "source_name"))
    # A source's rows are ordered by hash: buckets of the hash's range, then the order within each.
    mixed = F.xxhash64(F.lit(seed), "doc_id")
    n_buckets = F.ceil(F.col("source_rows") / ROWS_PER_BUCKET)
    placed = sized.join(small, sized["source"].eqNullSafe(F.col("source_name"))).withColumn("bucket", F.pmod(mixed, n_buckets))
    within = Window.partitionBy("sid", "bucket").orderBy(mixed, "doc_id", "size")
    placed = placed.withColumn("row", F.row_number().over(within)).withColumn(
        "start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    placed = keep(placed.drop("source_name", "source_rows", "slots", "shards"))
    lengths = placed.groupBy("sid", "bucket").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("sid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keep(lengths.select("sid", "bucket", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("offset")))
    placed = placed.join(broadcast_if_small(offsets), ["sid", "bucket"]).withColumn("start", F.col("start") + F.col("offset"))
    # Slots are made in chunks, so that a large source's slots come from many tasks.
    chunks = sources.where("slots > 0").select(
        "sid", "blocks", "block_len", "slots", "target", "shards",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_PER_CHUNK))).alias("chunk"),
    ).repartition("sid", "chunk")
    last = F.least(F.col("slots"), (F.col("chunk") + 1) * SLOTS_PER_CHUNK) - 1
    slots = chunks.select("*", F.explode(F.sequence(F.col("chunk") * SLOTS_PER_CHUNK, last)).alias("slot")).select(
        "sid",
        permuted(F.col("slot"), F.col("blocks"), F.pmod(F.xxhash64(F.lit(seed), "sid"), F.lit(1 << 30))).alias("block"),
        F.floor(F.col("slot") / F.col("blocks")).alias("turn"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "sid", "slot"), F.col("shards")).alias("shard"),
        # The last slot takes only what the target still lacks.
        F.least(F.col("block_len").cast("double"), F.col("target") - F.col("slot") * F.col("block_len")).cast("long").alias("use"),
    )
    return placed, slots


def pieces(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per document and slot that takes words of it: first word, number of words, shard and turn.

    Documents from which nothing is taken have one row with zero words.
    """
    first = F.floor(F.col("start") / F.col("block_len"))
    last = F.floor((F.col("start") + F.col("size") - 1) / F.col("block_len"))
    cut = placed.select(
        "doc_id", "size", "source_size", "target", "sid", "bucket", "row", "start", "block_len",
        F.explode(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(F.lit(-1).cast("long")))).alias("block"),
    )
    begin = F.greatest(F.col("start"), F.col("block") * F.col("block_len"))
    end = F.least(F.col("start") + F.col("size"), F.col("block") * F.col("block_len") + F.coalesce("use", F.lit(0)))
    # The slots grow with the input, which Spark can't tell from the few rows they are made of.
    return cut.join(slots.hint("merge"), ["sid", "block"], "left").withColumn("first", begin - F.col("start")).withColumn(
        "words", F.greatest(F.coalesce(end - begin, F.lit(0)), F.lit(0))
    )


def mix_counts(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS, block_words: int = 128, seed: int = 7
) -> DataFrame:
    """How many words the mix takes from each document of ``docs`` (doc_id, text, source).

    Returns doc_id, size, source_size, target and taken, one row per input row.  Null
    texts have no words, a null source is a source of its own, and other columns are
    ignored.  No text is taken more than ``most`` times, rounded up.
    """
    placed, slots = plan_mix(docs, share, most, weights, block_words, SHARD_WORDS, seed)
    return (
        pieces(placed, slots)
        .groupBy("sid", "bucket", "row", "doc_id", "size", "source_size", "target")
        .agg(F.sum("words").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mix_documents(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights=WEIGHTS,
    block_words: int = 2048,
    shard_words: int = SHARD_WORDS,
    seed: int = 7,
    shard_column: str | None = None,
) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs`` and n_chars, if there, counted anew.

    A row holds what one turn through its source takes of a document, in the
    document's order: the whole text, or the words inside the blocks that were drawn.
    A document can therefore appear once per turn.  Texts without words are in no
    block and are left out.  The rows are laid out by output shard, each of about
    ``shard_words`` words and in random order; ``shard_column`` names a column for
    the shard's number, if wanted.  doc_id must be unique.
    """
    placed, slots = plan_mix(docs, share, most, weights, block_words, shard_words, seed)
    taken = (
        pieces(placed, slots)
        .where("words > 0")
        .groupBy(F.col("doc_id").alias("taken_doc"), "turn")
        .agg(F.min("shard").alias("shard"), F.max("size").alias("size"), F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts"))
    )
    parts = F.regexp_extract_all(docs["text"], F.lit(f"{WORD}{WHITE_SPACE}*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform(taken["parts"], lambda p: F.slice(parts, (p["first"] + 1).cast("int"), p["words"].cast("int")))), "")
    text = F.when(taken["words"] == taken["size"], docs["text"]).otherwise(cut).alias("text")
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_doc"]))
    place = F.xxhash64(F.lit(seed), taken["taken_doc"], taken["turn"])
    dealt = joined.repartition(taken["shard"]).sortWithinPartitions(taken["shard"], place)
    shard = [taken["shard"].alias(shard_column)] if shard_column else []
    return counted_anew(dealt.select(*[text if c == "text" else docs[c] for c in docs.columns], *shard))
