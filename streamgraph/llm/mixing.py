"""Mixing sources to target weights by temperature.

A source's share of all words, raised to an exponent between 0 and 1 and
normalised, becomes its weight: 1 keeps the shares, 0 makes all sources equal.
The exponent is bisected so that the weights reach a target entropy without
repeating any source more often than allowed. Weights times the budget say how
often each source is passed through. Every pass takes the source's blocks of
documents in a new order, and the last one stops where the budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamgraph.session import materialize

#: Entropy of the weights to reach, as a share of that of equal weights.
TARGET_ENTROPY = 0.97
#: How often a source may be passed through.
MAX_PASSES = 4.0
#: Documents of a block, on average.
BLOCK_DOCUMENTS = 1024
#: Exponents tried at once, and rounds; together they narrow it to 1e-5.
TRIED, ROUNDS = 17, 4


def _hash(*parts: Column | int) -> Column:
    return F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])


def _words(text: Column) -> Column:
    """Number of words, by the spaces between them."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1).cast("long")


def _source_key(source: Column) -> Column:
    """A source as text that is never null, so that a null source is one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def choose_exponent(sizes: DataFrame, budget: float | None = None, target_entropy: float = TARGET_ENTROPY, max_passes: float = MAX_PASSES) -> float:
    """The exponent for ``sizes`` (``key, words``, one row a source).

    It is the largest that reaches the target entropy, or the smallest that
    keeps to ``max_passes`` where that is larger; 1 if neither asks for less.
    Only sums over the sources come to the driver, however many there are.
    """
    used = sizes.where("words > 0")
    total, sources, least = used.agg(F.sum("words"), F.count("*"), F.min("words")).first()
    if not total:
        return 1.0
    share = F.col("words") / total
    scale = (budget or total) / total

    def fits(exponents: list[float]) -> list[tuple[bool, bool]]:
        """Whether each exponent reaches the entropy, and the limit."""
        sums = used.agg(*[f(F.pow(share, F.lit(a))) for a in exponents for f in (F.sum, lambda x: F.sum(x * F.log(share)))]).first()
        out = []
        for i, a in enumerate(exponents):
            weight, slope = sums[2 * i], sums[2 * i + 1]
            entropy = math.log(weight) - a * slope / weight
            passes = (least / total) ** (a - 1) / weight * scale
            out.append((entropy >= target_entropy * math.log(sources) - 1e-12, passes <= max_passes + 1e-12))
        return out

    def narrow(low: float, high: float, goes_up: bool, part: int) -> float:
        """Bisect, many cuts at a time, where ``part`` of ``fits`` changes."""
        for _ in range(ROUNDS):
            cuts = [low + (high - low) * i / (TRIED + 1) for i in range(1, TRIED + 1)]
            for cut, result in zip(cuts, fits(cuts)):
                if result[part] != goes_up:
                    low = cut
                else:
                    high = cut
                    break
        return high if goes_up else low

    ends = fits([0.0, 1.0])
    by_entropy = 1.0 if ends[1][0] else narrow(0.0, 1.0, False, 0)
    by_limit = 0.0 if ends[0][1] else 1.0 if not ends[1][1] else narrow(0.0, 1.0, True, 1)
    return max(by_entropy, by_limit)


def plan_passes(members: DataFrame, exponent: float, budget: float | None, seed: int) -> DataFrame:
    """Per source: ``weight, passes``, its number of ``blocks``, the full
    passes, and the place (``last_block, last_document``) in the block order
    of the last pass up to which documents are taken."""
    sizes = members.groupBy("key").agg(F.sum("words").alias("words"), F.count("*").alias("documents"))
    totals = sizes.where("words > 0").agg(F.sum("words").alias("w"), F.sum(F.pow("words", F.lit(exponent))).alias("z")).first()
    weight = F.when(F.col("words") > 0, F.pow("words", F.lit(exponent)) / (totals.z or 1.0)).otherwise(0.0)
    passes = F.when(F.col("words") > 0, F.col("weight") * float(budget or totals.w or 0) / F.col("words")).otherwise(1.0)
    sources = sizes.withColumn("weight", weight).withColumn("passes", passes)
    sources = sources.withColumn("full", F.floor(F.col("passes") + 1e-9).cast("int")).withColumn("blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS))
    sources = materialize(sources.withColumn("rest", F.greatest(F.lit(0.0), F.col("passes") - F.col("full")) * F.col("words")), "mixing-sources")

    placed = _place(members.join(sources.select("key", "full", "blocks", "rest"), "key"), F.col("full"), seed)
    by_block = placed.groupBy("key", "block_order", "rest").agg(F.sum("words").alias("words"))
    before = F.sum("words").over(Window.partitionBy("key").orderBy("block_order")) - F.col("words")
    # the block in which the rest of the budget ends
    last = by_block.withColumn("before", before).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
    inside = placed.drop("rest").join(last.select("key", "block_order", "rest", "before"), ["key", "block_order"])
    order = Window.partitionBy("key", "block_order").orderBy("document_order").rangeBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("words").over(order) <= F.col("rest")
    cut = inside.withColumn("taken", reached).groupBy("key").agg(
        F.max("block_order").alias("last_block"), F.max(F.when(F.col("taken"), F.col("document_order"))).alias("last_document")
    )
    return sources.select("key", "weight", "passes", "full", "blocks").join(cut, "key", "left")


def _place(rows: DataFrame, epoch: Column, seed: int) -> DataFrame:
    """Each document's block, and the order of blocks and documents in a pass."""
    block = F.pmod(_hash(seed, F.col("id")), F.col("blocks"))
    return (
        rows.withColumn("block", block)
        .withColumn("block_order", _hash(seed, epoch.cast("int"), F.col("key"), F.col("block")))
        .withColumn("document_order", _hash(seed + 1, epoch.cast("int"), F.col("id")))
    )


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", budget: float | None = None, target_entropy: float = TARGET_ENTROPY, max_passes: float = MAX_PASSES, seed: int = 17) -> DataFrame:
    """``row, epoch, block, turn``: the mixed corpus, one row for each time
    that a document is used.

    ``row`` is the document's row, ``epoch`` the pass, ``block`` the block and
    ``turn``, from 0 to 1, the block's place in the whole run: sorted by it,
    all sources are spread evenly. ``budget`` is in words (that of the corpus
    by default). A source is passed through whole, or up to the document that
    would exceed its part. A null source is a source of its own; one without
    any word is used once; repeated rows are used each.
    """
    key = _source_key(F.col(f"`{source_col}`"))
    members = docs.select(F.col(f"`{id_col}`").alias("id"), key.alias("key"), _words(F.col(f"`{text_col}`")).alias("words"))
    members = materialize(members, "mixing-members")
    sizes = materialize(members.groupBy("key").agg(F.sum("words").alias("words")), "mixing-sizes")
    exponent = choose_exponent(sizes, budget, target_entropy, max_passes)
    plan = materialize(plan_passes(members, exponent, budget, seed), "mixing-plan")

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id_col}`").alias("id"), key.alias("key"))
    used = rows.join(plan, "key").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full"))))
    placed = _place(used, F.col("epoch"), seed)
    in_rest = (F.col("block_order") < F.col("last_block")) | ((F.col("block_order") == F.col("last_block")) & (F.col("document_order") <= F.col("last_document")))
    taken = placed.where((F.col("epoch") < F.col("full")) | in_rest)
    place = F.col("block_order") / float(1 << 64) + 0.5  # hashes lie evenly around 0
    return taken.select("row", "epoch", "block", F.least(F.lit(1.0), (F.col("epoch") + place) / F.col("passes")).alias("turn"))
