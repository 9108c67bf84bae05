"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every text is reduced to its set of word shingles and to minwise tokens of that set.
A tree puts documents with two equal minwise tokens into one node.  Nodes that are still
large branch again on further tokens, so similar documents stay together in at least one
branch while others part.  Small nodes are compared exhaustively.
Several independent trees bring the recall of a pair at the threshold above 0.999.

Large groups of near copies would never part, since they share nearly all tokens.  All
documents of a node are therefore first compared with its leader, the one in the middle of
the group, which costs one comparison each and settles most of the group.  If two of the
others are linked and one of them isn't linked to the leader, they differ from the leader in
much the same shingles.  So documents like the leader are looked up by their differences to
it, rare ones first, in which unrelated edits of one text have little in common.  Every link
is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import broadcast_if_small, store, text_of

TREES = 12  # for similarities of 0.8 and more
MORE_TREES = 32
TOKENS = 64
SMALL = 48  # documents of a node that are compared exhaustively
SPREAD = 1000  # comparisons with one document that a task makes

_RANDOM = np.random.default_rng(11)
#: Odd multipliers of the minwise hash functions.
FACTORS = _RANDOM.integers(0, 2**63, TOKENS, dtype="uint64") * np.uint64(2) + np.uint64(1)
#: A random number for each byte; A-Z count as a-z, and white space as nothing.
BYTES = _RANDOM.integers(1, 2**63, 256, dtype="uint64")
BYTES[65:91] = BYTES[97:123]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTES[SPACE] = 0
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
PIECE = 1 << 16  # bytes hashed at once, which bounds the tables of powers
POWERS = np.cumprod(np.full(PIECE, BASE, "uint64"))
INVERSE_POWERS = np.cumprod(np.full(PIECE, BASE_INVERSE, "uint64"))


def stored(df: DataFrame) -> DataFrame:
    """Store a step's result as a table.  Its size is then known, where a checkpoint would multiply estimates from step to step."""
    return store(df, "near-duplicates")


def word_hashes(raw: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, in order: sums of its bytes' numbers times powers of a base."""
    found = []
    at = 0
    while at < len(raw):
        end = min(len(raw), at + PIECE)
        while at < end < len(raw) and not SPACE[raw[end - 1]]:
            end -= 1
        if end == at:  # a word longer than a piece
            end = next((i for i in range(at + PIECE, len(raw)) if SPACE[raw[i]]), len(raw))
            found.append(np.array([int.from_bytes(blake2b(raw[at:end].lower(), digest_size=8).digest(), "little")], "uint64"))
            at = end
            continue
        b = np.frombuffer(raw, "uint8", end - at, at)
        gap = SPACE[b]
        starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
        if len(starts):
            found.append(np.add.reduceat(BYTES[b] * POWERS[: len(b)], starts) * INVERSE_POWERS[starts])
        at = end
    return np.concatenate(found) if found else np.empty(0, "uint64")


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a text of fewer words has one, an empty text none."""
    words = word_hashes(text.encode())
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, "uint64")
    for i in range(width):
        out = (out ^ words[i : i + len(out)]) * np.uint64(BASE)
        out ^= out >> np.uint64(31)
    return np.unique(out)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, digest (128 bits of the set), tokens (its minwise tokens) and s1, s2 (two bits of each) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            # One text at a time, and its tokens as an array, so that a task holds little more than the batch.
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), width)
                tokens = [int((s * f).min() >> np.uint64(33)) for f in FACTORS] if len(s) else []
                bits = sum((t & 3) << (2 * i) for i, t in enumerate(tokens)).to_bytes(16, "little")
                s1, s2 = np.frombuffer(bits, "<i8").tolist()
                rows.append((len(s), blake2b(s.tobytes(), digest_size=16).hexdigest(), np.array(tokens, "int32"), s1, s2))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.int64(), pa.int64())
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", "n_shingles", "digest", "tokens", "s1", "s2"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, digest string, tokens array<int>, s1 long, s2 long")


def other_bits(percent: int) -> int:
    """Of 128 sketch bits, how many two sets at the threshold may differ in, but for about one pair in ten thousand."""
    apart = 1 - percent / 100
    return math.ceil(TOKENS * apart + 4.2 * math.sqrt(TOKENS * (1.5 * apart - apart**2)))


def alike(x: dict, y: dict, percent: int) -> Column:
    """Whether two sets may reach the threshold: sizes within it, and few different sketch bits."""
    sizes = 100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"])
    return sizes & (F.bit_count(x["s1"].bitwiseXOR(y["s1"])) + F.bit_count(x["s2"].bitwiseXOR(y["s2"])) <= other_bits(percent))


def compared(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of ``pairs`` (a, b, deep): linked if 100 * intersection >= percent * union.

    ``rest`` has short hashes of the shingles that only one of them has, where ``deep`` asks for them.
    Texts travel to the comparison, as they compress and take less room than the hashes of their shingles.
    """
    pairs = stored(pairs)
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = docs.select(docs["doc_id"].cast("long").alias("id"), text_of(docs).alias("text"))
    texts = texts.join(broadcast_if_small(ids), "id", "left_semi").dropDuplicates(["id"])
    # A document with many partners is copied, so that its comparisons spread over tasks.
    copies = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / SPREAD).alias("copies"))
    dealt = pairs.join(copies, "a").withColumn("copy", F.pmod(F.xxhash64("b"), F.col("copies"))).drop("copies")
    first = texts.join(copies, F.col("id") == F.col("a")).select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            linked, rest = [], []
            # Texts are taken out of a batch one at a time, which bounds the memory of a task.
            for a, deep, text_a, text_b in zip(*map(batch.column, ("a", "deep", "text_a", "text_b")), strict=True):
                if a != last:  # rows of one document mostly follow each other
                    last, x = a, shingle_set(text_a.as_py(), width)
                y = shingle_set(text_b.as_py(), width)
                other = np.setxor1d(x, y, assume_unique=True)
                common = (len(x) + len(y) - len(other)) // 2
                linked.append(100 * common >= percent * (common + len(other)))
                rest.append((other >> np.uint64(33)).astype("int32") if deep.as_py() else [])
            columns = [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(rest, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "linked", "rest"])

    return stored(dealt.join(second, "b").join(first, ["a", "copy"]).mapInArrow(compare, "a long, b long, linked boolean, rest array<int>"))


def components(edges: DataFrame) -> DataFrame:
    """Label (id, component) every end of ``edges`` (a, b) with the smallest id it is connected to.

    Each step takes the smallest label among a row's neighbours and then that
    label's own label, so long chains shorten quickly.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("least"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "least").alias("next"), "component")
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = stored(lower.join(jump, "next").select("id", F.least("next", "far").alias("new"), "component"))
        labels = moved.select("id", F.col("new").alias("component"))
        if not moved.where("new != component").limit(1).count():
            return labels


def majority(sketch: str) -> Column:
    """The bits that most of a group's sketches have."""
    votes = [F.sum(F.shiftright(sketch, i).bitwiseAND(F.lit(1))) for i in range(64)]
    bits = [F.when(2 * v > F.count(F.lit(1)), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0)) for i, v in enumerate(votes)]
    return reduce(Column.bitwiseOR, bits).cast("long")


def with_leaders(sets: DataFrame, trees: int) -> DataFrame:
    """Members of the nodes of ``trees`` trees that have more than one: node, size, rep, n, s1, s2 and the node's leader.

    That is the member with the smallest doc_id, and in large nodes the one whose sketch is nearest to what most members have.
    Most nodes have a single member, so these are left out before the sketches are joined.
    """
    roots = F.array(*[F.xxhash64(F.lit(t), F.get("tokens", F.lit(2 * t)), F.get("tokens", F.lit(2 * t + 1))) for t in range(trees)])
    nodes = sets.select("rep", F.explode(roots).alias("node"))
    sizes = stored(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    members = stored(nodes.join(sizes, "node").join(sets.select("rep", "n", "s1", "s2"), "rep"))
    member = F.struct("rep", "n", "s1", "s2")
    first = members.groupBy("node").agg(F.min(member).alias("first"))
    large = members.where(F.col("size") > SMALL)
    middle = large.groupBy("node").agg(majority("s1").alias("m1"), majority("s2").alias("m2"))
    away = F.bit_count(F.col("s1").bitwiseXOR(F.col("m1"))) + F.bit_count(F.col("s2").bitwiseXOR(F.col("m2")))
    central = large.join(middle, "node").groupBy("node").agg(F.min_by(member, F.struct(away, "rep")).alias("central"))
    leaders = first.join(central, "node", "left").select("node", F.coalesce("central", "first").alias("leader"))
    return stored(members.join(leaders, "node"))


def unsettled(led: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of nodes that still hold several components, with their component."""
    own = led.join(labels.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    mixed = own.groupBy("node").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    return own.join(mixed.select("node"), "node", "left_semi")


def pairs_within(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of alike members of one group that are in different components.

    ``groups`` has group, rep, n, s1, s2 and component, and ``done``: members with the same one have been paired before.
    """
    xs, ys = ({c: F.col(f"{at}.{c}") for c in ("group", "rep", "n", "s1", "s2", "component", "done")} for at in ("x", "y"))
    other = (xs["group"] == ys["group"]) & (xs["rep"] < ys["rep"]) & (xs["component"] != ys["component"])
    new = xs["done"].isNull() | ys["done"].isNull() | (xs["done"] != ys["done"])
    return groups.alias("x").join(groups.alias("y"), other & new & alike(xs, ys, percent)).select(xs["rep"].alias("a"), ys["rep"].alias("b"))


def pairs_by_difference(near: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different components that may be linked, where at least one isn't linked to the leader both were compared with.

    ``near`` has lead, lead_n, rep, n, component, linked and ``rest``, the shingles that only one of leader and rep has.
    Two sets differ in what their rests don't share, so linked ones share at least half of
    rest + rest - (100 - percent) / (100 + percent) * (n + n).  With each rest in one order, rare shingles first, the first
    shared one has that many left in both, itself included.
    """
    more, less = 100 + percent, 100 - percent
    differs = F.size("rest")
    # The fewest shared with any partner; one that is linked to the leader only meets those that aren't.
    any_partner = differs - less * F.col("n") / percent
    unlinked_partner = differs / 2 + less * (F.col("lead_n") - F.col("n")) / (2 * more)
    fewest = F.when(F.col("linked"), F.greatest(any_partner, unlinked_partner)).otherwise(any_partner)
    fields = ["lead", "rep", "n", "component", "linked", "differs"]
    # Rounded down a little, so that no shingle is lost to the division.
    rests = near.withColumn("differs", differs).withColumn("fewest", F.ceil(fewest - 0.001).cast("int"))
    shingles = stored(rests.select(*fields, "fewest", F.explode("rest").alias("shingle")))
    often = shingles.groupBy("lead", "shingle").agg(F.count(F.lit(1)).alias("often"))
    order = Window.partitionBy("lead", "rep").orderBy(F.desc("often"), "shingle")
    ranked = shingles.join(often, ["lead", "shingle"]).withColumn("left", F.row_number().over(order))
    keys = stored(ranked.where("left >= fewest").select(*fields, "shingle", "left"))
    xs, ys = ({c: F.col(f"{at}.{c}") for c in [*fields, "shingle", "left"]} for at in ("x", "y"))
    other = (xs["lead"] == ys["lead"]) & (xs["shingle"] == ys["shingle"]) & (xs["component"] != ys["component"])
    once = ys["linked"] | (xs["rep"] < ys["rep"])
    shared = 2 * more * F.least(xs["left"], ys["left"]) >= more * (xs["differs"] + ys["differs"]) - less * (xs["n"] + ys["n"])
    met = keys.where("not linked").alias("x").join(keys.alias("y"), other & once & shared)
    return met.select(F.least(xs["rep"], ys["rep"]).alias("a"), F.greatest(xs["rep"], ys["rep"]).alias("b"))


def crowded_pairs(crowded: DataFrame, stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare in ``crowded`` nodes, after ``stars`` compared their members with the leaders.

    Members like the leader meet by their differences to it.  Members that aren't linked to the leader also branch by two
    tokens that the node selects, in two ways.
    """
    fields = ["rep", "n", "s1", "s2", "component"]
    members = crowded.select("node", *fields, F.col("leader.rep").alias("lead"), F.col("leader.n").alias("lead_n")).where("rep != lead")
    found = stars.select(F.col("a").alias("lead"), F.col("b").alias("rep"), "linked", "rest")
    near = members.drop("node").distinct().join(found, ["lead", "rep"])

    known = stored(members.join(found.drop("rest"), ["lead", "rep"], "left").where("linked is null or not linked"))
    pick = lambda i: F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int")
    ways = F.array(*[F.xxhash64("node", pick(i), F.get("tokens", pick(i)), pick(i + 1), F.get("tokens", pick(i + 1))) for i in (0, 2)])
    done = F.when(F.col("linked").isNotNull(), F.col("lead")).alias("done")
    apart = sets.select("rep", "tokens").join(broadcast_if_small(known), "rep").select(*fields, F.explode(ways).alias("group"), done)
    return pairs_by_difference(near, percent).union(pairs_within(stored(apart), percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of near-duplicate documents in ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``width``-word shingles (words in lower
    case A-Z, split at white space) have a Jaccard similarity of ``percent`` / 100 or more, 0.5 at least.
    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept.  Null and empty texts are linked with nothing; equal
    sets are always linked.  doc_id must be unique; rows without one are not linked.
    """
    if not 50 <= percent <= 100:
        raise ValueError("the sketches find similarities of 50 to 100 percent")
    trees = TREES if percent >= 80 else MORE_TREES
    signed = stored(signatures(docs, width))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    first = [F.first(c).alias(c) for c in ("tokens", "s1", "s2")]
    sets = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), *first))
    led = with_leaders(sets, trees)
    own, lead = ({c: F.col(f"{at}{c}") for c in ("rep", "n", "s1", "s2")} for at in ("", "leader."))
    # In large nodes, also those that may be linked to one that is linked to the leader.
    close = alike(own, lead, percent) | (F.col("size") > SMALL) & alike(own, lead, 2 * percent - 100)
    near = led.where((own["rep"] != lead["rep"]) & close).groupBy(lead["rep"].alias("a"), own["rep"].alias("b"))
    stars = compared(near.agg(F.bool_or(F.col("size") > SMALL).alias("deep")), docs, width, percent)
    links = stars.where("linked").select("a", "b")
    labels = components(links)

    left = stored(unsettled(led, labels))
    small = left.where((F.col("size") <= SMALL) & (own["rep"] != lead["rep"])).withColumnRenamed("node", "group")
    pairs = pairs_within(small.withColumn("done", F.lit(None).cast("long")), percent)
    pairs = pairs.union(crowded_pairs(left.where(F.col("size") > SMALL), stars, sets, percent)).distinct()
    more = compared(pairs.withColumn("deep", F.lit(False)), docs, width, percent).where("linked").select("a", "b")
    if more.limit(1).count():
        labels = components(links.union(more))
    classes = sets.join(labels, sets["rep"] == labels["id"], "left").select("digest", F.coalesce("component", "rep").alias("component_id"))
    linked = signed.join(classes, "digest", "left").withColumn(
        "component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    )
    return linked.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest doc_id; columns unchanged."""
    gone = near_duplicates(docs, width, percent).where("not kept").select(F.col("doc_id").alias("copy_doc"))
    return docs.join(gone, docs["doc_id"] == gone["copy_doc"], "left_anti")
