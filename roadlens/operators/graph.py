"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import fresh_dir


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label every end of ``edges`` (``scope``, a, b) with the least end it is connected to: ``scope``, id, component.

    ``scope`` columns are equal at both ends of an edge.  Every round, the neighbours of an
    end are all linked to the least among them.  Larger neighbours are linked in one half of a round and
    smaller ones in the other, so edges don't multiply, and paths of any length shrink to
    stars in a number of rounds that grows with the logarithm of their length.  Each
    round is stored as a table in the shared folder.
    """
    spark, folder = edges.sparkSession, fresh_dir(edges.sparkSession, "components")
    keys, rounds = list(scope), count()

    def stored(links: DataFrame) -> DataFrame:
        path = f"{folder}/{next(rounds)}"
        links.write.parquet(path)
        return spark.read.schema(links.schema).parquet(path)

    def relinked(links: DataFrame, larger: bool) -> DataFrame:
        """Link the larger (or the smaller) neighbours of each end, and the end itself, to the least of its neighbours."""
        both = links.select(*keys, F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            both = both.union(links.select(*keys, F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        moved = both.join(least, [*keys, "u"]).where("v > u" if larger else "v != least")
        out = moved.select(*keys, F.col("v").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.union(least.select(*keys, F.col("u").alias("a"), F.col("least").alias("b")))
        return out.where("a != b").distinct()

    # Links run from the larger end to the smaller one.
    links = stored(edges.select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        new = stored(relinked(relinked(links, larger=True), larger=False))
        if not new.exceptAll(links).limit(1).count() and new.count() == links.count():
            break
        links = new
    ends = links.select(*keys, F.col("a").alias("id"), F.col("b").alias("component"))
    roots = links.select(*keys, F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return ends.union(roots)
