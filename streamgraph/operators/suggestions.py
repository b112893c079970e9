"""Whom to follow next: those followed by most of the ids that one follows already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgraph.session import materialize

#: Ids with the most ways over them, whose followers are compared as bits of one long
#: number without its sign.
HUBS = 63


def _levels(places: Column) -> Column:
    """The powers of 32 below each number of places: what is joined by them is looked at
    no further than needed."""
    return F.floor(F.log(32.0, places + 0.5)).cast("int")


def follow_suggestions(edges: DataFrame, places: int = 10, hubs: int = HUBS) -> DataFrame:
    """``user_id, place, suggested_id, via``: per ``src``, the ids followed by most
    of those that it follows, at most ``places`` of them.

    ``via`` is their number; equal ones go by the smaller id. Nobody is suggested
    to themselves or to someone who follows them already. Repeated edges count
    once and self-loops not at all.

    Over a hub lead as many ways as its followers times those it follows, so
    these are not walked one by one: see :func:`_over_hubs`. Ways over other ids
    are, and a pair that they join gets its hubs added.
    """
    follows = materialize(edges.where("src != dst").select("src", "dst").distinct(), "follows")
    followed = follows.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("followed"))
    ways = follows.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers")).join(followed, "id")
    most = ways.orderBy(F.desc(F.col("followers") * F.col("followed")), "id").select("id").take(min(hubs, HUBS))
    bits = F.broadcast(follows.sparkSession.createDataFrame([(r.id, n) for n, r in enumerate(most)], "hub long, n int").selectExpr("hub", "shiftleft(1L, n) as bit"))
    users = follows.join(bits, F.col("dst") == F.col("hub")).groupBy(F.col("src").alias("user_id")).agg(F.bit_or("bit").alias("follows_hubs"))
    users = materialize(users.join(followed.withColumnRenamed("id", "user_id"), "user_id"), "followers-of-hubs")
    others = follows.join(bits, F.col("src") == F.col("hub")).groupBy(F.col("dst").alias("suggested_id")).agg(F.bit_or("bit").alias("hubs"))
    others = materialize(others, "followed-by-hubs")

    first = follows.join(bits, F.col("dst") == F.col("hub"), "left_anti").withColumnsRenamed({"src": "user_id", "dst": "middle"})
    first = first.join(users.drop("followed"), "user_id", "left")
    second = follows.join(bits, F.col("src") == F.col("hub"), "left_anti").withColumnsRenamed({"src": "middle", "dst": "suggested_id"})
    second = second.join(others, "suggested_id", "left")
    shared = F.coalesce(F.bit_count(F.col("follows_hubs").bitwiseAND(F.col("hubs"))), F.lit(0))
    walked = first.join(second, "middle").select("user_id", "suggested_id", F.lit(1).alias("ways"), shared.alias("shared"), F.lit(False).alias("known"))
    known = follows.select(F.col("src").alias("user_id"), F.col("dst").alias("suggested_id"), F.lit(0).alias("ways"), F.lit(0).alias("shared"), F.lit(True).alias("known"))
    over_hubs = _over_hubs(users, others, places).select("user_id", "suggested_id", F.lit(0).alias("ways"), "shared", F.lit(False).alias("known"))
    pairs = walked.unionByName(known).unionByName(over_hubs).where("user_id != suggested_id").groupBy("user_id", "suggested_id")
    counts = pairs.agg((F.sum("ways") + F.max("shared")).alias("via"), F.max("known").alias("known")).where("not known")
    order = Window.partitionBy("user_id").orderBy(F.desc("via"), "suggested_id")
    return counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).select("user_id", "place", "suggested_id", "via")


def _over_hubs(users: DataFrame, others: DataFrame, places: int) -> DataFrame:
    """``user_id, suggested_id, shared``: per user the ids that most of its hubs follow.

    Users with the same hubs have the same list, and of ids with the same hubs the
    smaller come first, so sets of hubs are compared instead of ids. A user's list
    is longer than ``places`` by itself and those it follows, as these drop out.
    """
    users = users.withColumn("room", F.col("followed") + places + 1)
    bit = lambda column: F.explode(F.filter(F.transform(F.sequence(F.lit(0), F.lit(HUBS - 1)), lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n)), lambda b: F.col(column).bitwiseAND(b) != 0))
    asked = users.groupBy("follows_hubs").agg(F.max("room").alias("room")).withColumn("bit", bit("follows_hubs"))
    sets = others.select("hubs").distinct().withColumn("bit", bit("hubs"))
    both = F.col("follows_hubs").bitwiseAND(F.col("hubs"))
    met = asked.join(sets, "bit").where(both.bitwiseAND(-both) == F.col("bit"))  # once, by the lowest bit in both
    met = met.select("follows_hubs", "room", "hubs", F.bit_count(both).alias("shared"), F.explode(F.sequence(F.lit(0), _levels(F.col("room")))).alias("level"))
    nth = F.row_number().over(Window.partitionBy("hubs").orderBy("suggested_id"))
    members = others.withColumn("nth", nth).withColumn("level", _levels(F.col("nth")))
    listed = met.join(members, ["hubs", "level"]).where("nth <= room")
    rank = F.row_number().over(Window.partitionBy("follows_hubs").orderBy(F.desc("shared"), "suggested_id"))
    listed = listed.withColumn("rank", rank).where("rank <= room").select("follows_hubs", "suggested_id", "shared", "rank", _levels(F.col("rank")).alias("level"))
    readers = users.withColumn("level", F.explode(F.sequence(F.lit(0), _levels(F.col("room")))))
    return readers.join(listed, ["follows_hubs", "level"]).where("rank <= room").select("user_id", "suggested_id", "shared")
