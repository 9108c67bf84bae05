"""Drop lines that recur across documents, recognised by a fixed-depth tree of line templates.

Tokens with digits are variable fields.  A line's branch in the tree is its token
count and its leading tokens.  At the leaf, the rest of the line is cut into four
runs, and a template leaves one of them open: two lines of a branch that differ in
that run only, such as a name or a date, share the template.  Lines of medium length
have one template with no open run.  Short lines, and lines made mostly of numbers,
recur only with the same text.

Long lines may also differ in single tokens all over.  They are cut into more runs than
a tenth of their tokens, so two lines that are equal in nine tokens of ten have a run in
common.  Each line is compared with the first line of each of its runs, which costs one
comparison a run however many lines share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import WHITE_SPACE, broadcast_if_small, counted_anew, keep, store, text_of

VARIABLE = "<*>"
LEADING = 2
RUNS = 4
#: From this many tokens on, a run of a line's rest may vary.
OPEN_FROM = 12
#: One token in so many may differ anywhere in a line.  Lines with fewer than two such tokens need no comparison.
ONE_IN = 10


def tokens_of(line: Column) -> Column:
    return F.array_remove(F.split(line, f"{WHITE_SPACE}+"), "")


def masked(text: Column) -> Column:
    """``text`` with a variable field in place of each token with a digit."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", VARIABLE)).otherwise(text)


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once: an array of one element binds it."""
    return F.transform(F.array(value), use)[0]


def line_keys(literal: Column, line: Column, min_tokens: int) -> Column:
    """Hashes of a line's templates, and of its single runs if it is long; ``line`` is the masked ``literal``."""

    fixed = lambda part: F.size(F.array_remove(part, VARIABLE))
    measured = lambda t: F.struct(t.alias("t"), fixed(t).alias("fixed"), F.xxhash64(F.size(t), F.slice(t, 1, LEADING)).alias("head"))

    def keys(of: Column) -> Column:
        t, all_fixed, head = of["t"], of["fixed"], of["head"]
        n = F.size(t)
        width = F.ceil((n - LEADING) / RUNS).cast("int")
        cut = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda i: F.slice(t, i * width + LEADING + 1, width))
        runs = F.transform(cut, lambda run: F.struct(F.xxhash64(run).alias("h"), fixed(run).alias("fixed"), F.size(run).alias("n")))

        def combined(r: Column) -> Column:
            # Without enough fixed tokens outside the open run, that run stays closed.
            whole = F.xxhash64(head, *[r[i]["h"] for i in range(RUNS)])
            enough = lambda o: 2 * (all_fixed - r[o]["fixed"]) >= n - r[o]["n"]
            return F.array(*[F.when(enough(o), F.xxhash64(head, F.lit(o), *[r[i]["h"] for i in range(RUNS) if i != o])).otherwise(whole) for o in range(RUNS)])

        opened = bound(runs, combined)
        same_text = F.array(F.xxhash64(F.lit("text"), F.regexp_replace(literal, f"{WHITE_SPACE}+$", "")))
        none = F.array().cast("array<bigint>")
        numbers = 2 * all_fixed < n
        templates = F.when(n == 0, none).when((n < min_tokens) | numbers, same_text).when(n >= OPEN_FROM, opened).otherwise(F.array(F.xxhash64(t)))
        parts = F.floor(n / ONE_IN).cast("int") + 1
        part = F.ceil((n - LEADING) / parts).cast("int")
        single = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.xxhash64(head, i, F.slice(t, i * part + LEADING + 1, part)))
        return F.struct(templates.alias("templates"), F.when((n >= 2 * ONE_IN) & (n >= min_tokens) & ~numbers, single).otherwise(none).alias("runs"))

    return bound(bound(tokens_of(line), measured), keys)


def line_table(docs: DataFrame, min_tokens: int) -> DataFrame:
    """One row per line: doc_id, text_hash, line_no (from 0), templates and runs."""
    text = text_of(docs)
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    keys = line_keys(F.col("line"), masked(F.col("line")), min_tokens)
    return lines.select("doc_id", "text_hash", "line_no", keys.alias("keys")).select("doc_id", "text_hash", "line_no", "keys.*")


def later_lines(lines: DataFrame, keys: str) -> DataFrame:
    """Lines that share one of their ``keys`` with another text's line: doc_id, line_no, and the key's first line as first_doc and first_line."""
    found = lines.select("doc_id", "text_hash", "line_no", F.explode(keys).alias("key"))
    # Most keys occur in one text only, so they are told apart by as little as possible.
    recurring = found.groupBy("key").agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("most")).where("least != most")
    shared = store(found.join(recurring.select("key"), "key"), "recurring-lines")
    first = shared.groupBy("key").agg(F.min(F.struct("doc_id", "line_no", "text_hash")).alias("first"))
    later = shared.join(first, "key").where(F.col("text_hash") != F.col("first.text_hash"))
    return later.select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"))


def mostly_equal(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` of lines that differ in at most one token of ONE_IN, as doc_id and line_no."""
    first = pairs.select(F.col("first_doc").alias("id"), F.col("first_line").alias("no"))
    wanted = pairs.select(F.col("doc_id").alias("id"), F.col("line_no").alias("no")).union(first).groupBy("id").agg(F.collect_set("no").alias("nos"))
    texts = docs.select("doc_id", "text").join(broadcast_if_small(keep(wanted)), F.col("doc_id") == F.col("id"))
    picked = bound(F.split("text", "\n"), lambda lines: F.transform("nos", lambda no: F.struct(no.alias("no"), lines[no].alias("line"))))
    numbered = texts.select("id", F.inline(picked))
    tokens = store(numbered.select("id", "no", tokens_of(masked(F.col("line"))).alias("tokens")), "line-tokens")
    a = tokens.select(F.col("id").alias("doc_id"), F.col("no").alias("line_no"), F.col("tokens").alias("a"))
    b = tokens.select(F.col("id").alias("first_doc"), F.col("no").alias("first_line"), F.col("tokens").alias("b"))
    differ = F.size(F.filter(F.zip_with("a", "b", lambda x, y: x != y), lambda x: x))
    return pairs.join(a, ["doc_id", "line_no"]).join(b, ["first_doc", "first_line"]).where(ONE_IN * differ <= F.size("a")).select("doc_id", "line_no")


def drop_recurring_lines(docs: DataFrame, min_tokens: int = 4) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that recur in several different texts.

    Lines with fewer than ``min_tokens`` tokens must have the same text, but for white space at the end.

    The document with the smallest doc_id keeps its line, so nothing is lost for
    good, and so do exact copies of it: equal texts count as one.  Lines repeated
    only within a document stay.  Returns all columns of ``docs``, with n_chars, if
    there, counted anew, plus dropped_lines.  Null texts stay null, and a text of
    which all lines go is empty.  doc_id must be unique; rows with a null doc_id stay as they are.
    """
    known = docs.where(docs["doc_id"].isNotNull())
    found = store(line_table(known, min_tokens), "line-templates")
    same = keep(later_lines(found, "templates").select("doc_id", "line_no").distinct())
    pairs = keep(later_lines(found, "runs").distinct().join(same, ["doc_id", "line_no"], "left_anti"))
    cut = same.union(mostly_equal(pairs, known))
    dropped = cut.groupBy(F.col("doc_id").alias("cut_doc")).agg(F.collect_set("line_no").alias("cut_lines"))
    joined = docs.join(dropped, docs["doc_id"] == dropped["cut_doc"], "left")
    numbers = dropped["cut_lines"]
    left = bound(F.split(docs["text"], "\n"), lambda lines: F.filter(lines, lambda _, no: ~F.array_contains(numbers, no)))
    text = F.when(numbers.isNull(), docs["text"]).otherwise(F.array_join(left, "\n")).alias("text")
    dropped_lines = F.coalesce(F.array_size(numbers), F.lit(0)).alias("dropped_lines")
    cleaned = joined.select(*[text if c == "text" else docs[c] for c in docs.columns if c != "dropped_lines"], dropped_lines)
    return counted_anew(cleaned)
