"""How ids of a graph reach each other along directed edges, how many they reach,
and how densely they are linked.

Each operator repeats one step over all ids until nothing changes. What a step needs
of an id is a number or a sketch of bounded size, never a list of its neighbours, and
steps are written in small runs, so that a lost executor repeats part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgraph.operators.graph import endpoint_ids, simple_undirected_edges
from streamgraph.session import materialize

#: Steps between two written tables.
STEPS = 4
#: Size of the sketches, as a power of two: a standard error of 1.6 %.
SKETCH_BITS = 12


def _until_settled(values: DataFrame, step, name: str) -> DataFrame:
    """Repeat ``step`` on ``id, value`` until all values stay. They are whole
    numbers that can only fall, so their sum tells."""
    before = None
    while True:
        for _ in range(STEPS):
            values = step(values)
        values = materialize(values, name)
        total = values.agg(F.sum(F.col("value").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return values
        before = total


def core_numbers(edges: DataFrame) -> DataFrame:
    """``id, core`` per edge endpoint: the largest k for which it belongs to a set
    of ids that are each linked to at least k others of the set.

    Direction, repeated edges and self-loops don't matter. An id's first guess is
    the number of its links. Then it takes the largest k for which k of its
    neighbours guess k or more; where no guess changes, all are right. Equal
    guesses are counted before they are compared, so a hub's neighbours never meet.
    """
    pairs = simple_undirected_edges(edges)
    links = pairs.select(F.col("u").alias("id"), F.col("v").alias("other")).unionByName(pairs.select(F.col("v").alias("id"), F.col("u").alias("other")))
    links = materialize(links, "core-links")
    as_good = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("value")))

    def step(guesses: DataFrame) -> DataFrame:
        counts = links.join(guesses.withColumnRenamed("id", "other"), "other").groupBy("id", "value").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("id", F.least("value", as_good).alias("value")).groupBy("id").agg(F.max("value").alias("value"))

    cores = _until_settled(links.groupBy("id").agg(F.count(F.lit(1)).alias("value")), step, "core-numbers")
    return endpoint_ids(edges).join(cores, "id", "left").select("id", F.coalesce("value", F.lit(0)).cast("long").alias("core"))


def _least_before(edges: DataFrame) -> DataFrame:
    """``id, value``: the smallest id from which edges lead to each one, itself
    included."""
    ids = endpoint_ids(edges)
    links = materialize(edges.unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst"))), "reach-links")
    step = lambda values: links.join(values.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("value").alias("value"))
    return _until_settled(ids.select("id", F.col("id").alias("value")), step, "least-before")


def mutual_reach(edges: DataFrame) -> DataFrame:
    """``id, group_id, members`` per edge endpoint: ids that reach each other along
    edges (``src`` to ``dst``) form a group, named after its smallest id.

    Each round finds the smallest id that leads to an id, and the smallest that it
    leads to. Where both are the same, the id belongs to that one's group. Ids
    that differ in either can't share a group, so the edges between them go, and
    the rest is searched again. Chains without a way back thereby fall apart in
    many places at once.
    """
    left, found = materialize(edges.where("src != dst").select("src", "dst").distinct(), "reach-edges"), []
    while not left.isEmpty():
        before = _least_before(left)
        after = _least_before(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        ends = materialize(before.withColumnRenamed("value", "before").join(after.withColumnRenamed("value", "after"), "id"), "reach-ends")
        found.append(ends.where("before = after").select("id", F.col("before").alias("group_id")))
        open_ = ends.where("before != after")
        one, other = (open_.select(F.col("id").alias(end), F.struct("before", "after").alias(f"{end}_ends")) for end in ("src", "dst"))
        left = materialize(left.join(one, "src").join(other, "dst").where("src_ends = dst_ends").select("src", "dst"), "reach-edges")
    groups = edges.sparkSession.createDataFrame([], "id long, group_id long")
    for part in found:
        groups = groups.unionByName(part)
    named = endpoint_ids(edges).join(groups, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    named = materialize(named, "reach-groups")
    return named.join(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")), "group_id").select("id", "group_id", "members")


def audience_sizes(edges: DataFrame, steps: int = 3) -> DataFrame:
    """``id, audience`` per edge endpoint: about how many other ids have a way of
    at most ``steps`` edges to it.

    Every id starts with a sketch of itself and passes it on; the sketches that
    arrive are merged. Sketches of the same ids are equal in whatever order these
    came, once merged with themselves: before, Spark also keeps an estimate that
    depends on the order.
    """
    ids = endpoint_ids(edges)
    links = edges.select("src", "dst").distinct().unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst"))).distinct()
    links = materialize(links, "audience-links")
    reached = ids.groupBy("id").agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("ids"))
    for _ in range(steps):
        arrived = links.join(reached.withColumnRenamed("id", "src"), "src")
        reached = arrived.groupBy(F.col("dst").alias("id")).agg(F.hll_union_agg("ids").alias("ids"))
    return reached.select("id", (F.hll_sketch_estimate(F.hll_union("ids", "ids")) - 1).alias("audience"))
