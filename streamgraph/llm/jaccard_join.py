"""Exact Jaccard similarity join of documents on their word shingles, by
pivots and regions.

Jaccard distance is a metric, and so is the size of two sets' difference; the
join prunes by the triangle inequality in both.

1. Documents with equal sets become one.
2. A document linked to another one lacks at most a known share of its
   shingles. One with more shingles that no other document has is apart from
   all and leaves; on text that is not copied, this is nearly every document.
3. The rest are put into regions: a document belongs to the regions of its
   rarest shingles, as many as a linked document could lack, plus one. Two
   linked documents meet in a region.
4. A region's pivot is the document that is closest to all of it, the one
   with the fewest rarer shingles. Members linked to the pivot are one class.
5. What is left of a region, its boundary, is joined again: only members
   outside the pivot's class, each with the windows of set sizes that a linked
   document can have given the shingles it already lacks.

Every candidate pair is verified on whole sets. A group of near copies costs
one comparison for each member and region, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.llm.batches import map_texts, slices
from streamgraph.operators.components import connected_components
from streamgraph.llm.shingles import mix, shingle_sets
from streamgraph.session import materialize

#: Words of a shingle, and the least similarity of linked documents in percent.
WORDS = 5
PERCENT = 80
#: One in this many shingles is looked at to find documents apart from all.
UNIVERSE_SHARE = 4
#: Ids up to this many are sent to all executors (some tens of MB).
MAX_BROADCAST_IDS = 2_000_000
#: Ratio between the bounds of a window of set sizes.
WINDOW_RATIO = 1.02


def _set_key(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64), len(shingles)], dtype=np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def _describe_sets(rows: DataFrame, words: int) -> DataFrame:
    """``id, n, key``: each document's set size and a hash of its set."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(batch.column("text").to_pylist(), words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())], names=["id", "n", "key"]
        )

    return map_texts(rows, "text", run, f"id {rows.schema['id'].dataType.simpleString()}, n long, key long")


def _shingles(rows: DataFrame, words: int, least: int, share: int) -> DataFrame:
    """``key, n, shingles`` of sets of at least ``least``; of the shingles,
    one in ``share``. A task returns equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            keys, sizes, values = [], [], []
            for s in shingle_sets(batch.column("text").to_pylist(), words):
                key = _set_key(s)
                if len(s) >= least and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    sizes.append(len(s))
                    values.append((s if share == 1 else s[s % np.uint64(share) == 0]).view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
            flat = np.concatenate(values) if values else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), lists], names=["key", "n", "shingles"])

    return rows.select("text").mapInArrow(run, "key long, n long, shingles array<long>")


def _is_link(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n_a + n_b - shared)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose whole sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    two = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(one, "a").join(two, "b").where(_is_link(shared, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _can_link(percent: int, x: str, y: str) -> Column:
    """Whether sets whose first shared shingle stands at these ranks can still
    be similar enough; both lack all their rarer shingles."""
    most = F.least(F.col(f"{x}.n") - F.col(f"{x}.rank"), F.col(f"{y}.n") - F.col(f"{y}.rank"))
    return _is_link(most, F.col(f"{x}.n"), F.col(f"{y}.n"), percent)


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, id, n, rank``: each document in the regions of its rarest
    shingles. ``rank`` counts the shingles that are rarer."""
    held = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    # shingles of one document alone are its rarest and open no region
    ordered = held.join(common, "shingle").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias("order"))
    alone = F.col("n") - F.size("order")
    lacking = F.floor((100 - percent) * F.col("n") / 100)
    kept = F.slice("order", F.lit(1), F.greatest(F.lit(0), lacking + 1 - alone).cast("int"))
    placed = ordered.select("id", "n", alone.alias("alone"), F.posexplode(kept).alias("place", "s"))
    return placed.select("s.shingle", "id", "n", (F.col("alone") + F.col("place")).alias("rank"))


def _window(n: Column) -> Column:
    return F.floor(F.log(n) / float(np.log(WINDOW_RATIO))).cast("int")


def _boundary_pairs(regions: DataFrame, pivots: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs that can be linked but are in different classes."""
    named = regions.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
    heads = pivots.select("shingle", F.col("pivot.id").alias("node")).join(classes, "node", "left").select("shingle", F.coalesce("component", "node").alias("head"))
    mixed = materialize(named.join(heads, "shingle").withColumn("outside", F.col("class") != F.col("head")), "join-boundary")
    # the smallest and largest set that can be linked to one of n shingles,
    # of which it shares at most n - rank
    left = F.col("n") - F.col("rank")
    largest = F.least(F.col("n"), F.floor((100 + percent) * left / percent) - F.col("n"))
    smallest = F.ceil(percent * F.col("n") / 100)
    reach = F.when(largest >= smallest, F.sequence(_window(smallest), _window(largest)))
    probes = mixed.withColumn("window", F.explode(reach))
    members = mixed.withColumn("window", _window(F.col("n")))
    found = []
    for probing, sought in (("outside", "true"), ("not outside", "outside")):
        x, y = probes.where(probing).alias("x"), members.where(sought).alias("y")
        same = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.window") == F.col("y.window"))
        larger_first = (F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & ((F.col("x.id") > F.col("y.id")) | ~F.col("y.outside") | ~F.col("x.outside")))
        apart = (F.col("x.class") != F.col("y.class")) & larger_first
        found.append(x.join(y, same & apart & _can_link(percent, "x", "y")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    return found[0].unionByName(found[1]).distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id, n, component`` for each row of ``docs``.

    ``n`` is the number of distinct ``words``-word shingles of the whole text,
    A-Z lower-cased; a shorter text is one shingle as a whole. Documents are
    linked if the shingles they share are at least ``percent`` of those that
    either has; ``component`` is the smallest id reachable by links, itself
    included. Null, empty and blank texts have no shingles and no links.
    Repeated rows come back each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    described = materialize(_describe_sets(rows, words), "join-sets")
    distinct = materialize(described.where("n > 0").groupBy("key", "n").agg(F.min("id").alias("id")), "join-distinct")

    # a set of n shingles can be linked to another one only if n / (n + 1) is enough
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62
    universe = _shingles(rows, words, least, UNIVERSE_SHARE).select("key", F.explode("shingles").alias("shingle"))
    owners = universe.groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    alone = owners.where("key = other").groupBy("key").agg(F.count("*").alias("alone"))
    near = distinct.where(F.col("n") >= least).join(alone, "key", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n"))
    near = materialize(near.select("id", "key"), "join-near")
    chosen = F.broadcast(near) if near.count() <= MAX_BROADCAST_IDS else near
    sets = _shingles(rows.join(chosen, "id"), words, least, 1).join(near, "key").select("id", "n", "shingles")
    sets = materialize(sets.dropDuplicates(["id"]), "join-near-sets")

    regions = materialize(_regions(sets, percent), "join-regions")
    pivots = materialize(regions.groupBy("shingle").agg(F.min(F.struct("rank", "id", "n")).alias("pivot"), F.count("*").alias("members")).where("members > 1"), "join-pivots")
    heads = pivots.select("shingle", "pivot.*").alias("y")
    to_pivot = regions.alias("x").join(heads, "shingle").where((F.col("x.id") != F.col("y.id")) & _can_link(percent, "x", "y"))
    links = materialize(_verified(to_pivot.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), sets, percent), "join-links")
    classes = connected_components(links)
    rest = materialize(_verified(_boundary_pairs(regions, pivots, classes, percent), sets, percent), "join-links")
    # links between classes, by the classes' smallest documents
    classes = connected_components(links.unionByName(rest))

    named = distinct.join(classes.withColumnRenamed("node", "id"), "id", "left").select("key", "n", F.coalesce("component", "id").alias("component"))
    return described.join(named, ["key", "n"], "left").select("id", "n", F.coalesce("component", "id").alias("component"))
