"""Benchmark passages in training texts, found by spaced seeds. SQL functions
only.

A seed is a mask over a short window of words; the words it leaves out may
differ. The windows at every word of the benchmark and of the texts are hashed
under each mask and joined. Around each hit the whole benchmark item is aligned
with the text word by word, so that a passage with replaced, inserted or missing
words is still recognised and a chance hit is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.session import materialize

#: Masks over windows of eight words; 1 marks a word that must be equal.
MASKS = ("11101101", "10110111", "11011011")
WINDOW = len(MASKS[0])
#: Least share of an item's words, and least number, found in place.
MIN_SHARE = 0.5
MIN_WORDS = 10
#: Words of a text read before and after an item's place, as a share of the
#: item's: what insertions may push outwards.
MARGIN = 0.25
#: Item words that one number of an alignment stands for; a sum of two such
#: numbers and a carry fits a long.
BITS = 62
#: Benchmarks up to this many words are sent to all executors (some tens of
#: MB of hashes); larger ones are joined by a shuffle.
MAX_BROADCAST_WORDS = 500_000


def _words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    parts = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, *kept: str) -> DataFrame:
    """``at, mask, seed`` and the columns ``kept``: each window's place, counted
    from 1, and its hash under each mask."""
    words, at = F.col("words"), F.col("at")
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1))
    hashes = [F.xxhash64(F.lit(m), *[F.get(words, at + (i - 1)) for i, bit in enumerate(mask) if bit == "1"]) for m, mask in enumerate(MASKS)]
    return rows.select(*kept, "words", F.explode(starts).alias("at")).select(*kept, "at", F.posexplode(F.array(*hashes)).alias("mask", "seed"))


def _word_places(items: DataFrame) -> DataFrame:
    """``item_id, version, item_words, places``: for each word of an item, the
    bits of its places, BITS to a number."""
    each = items.select("item_id", "version", F.size("words").alias("item_words"), F.posexplode("words").alias("place", "word"))
    held = each.groupBy("item_id", "version", "item_words", "word").agg(F.collect_set("place").alias("at"))
    bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("long"), place % BITS)
    number = lambda k: F.aggregate(F.filter("at", lambda p: F.floor(p / BITS) == k), F.lit(0).cast("long"), lambda t, p: t + bit(p))
    numbers = F.transform(F.sequence(F.lit(0), F.floor((F.col("item_words") - 1) / BITS).cast("int")), number)
    return held.groupBy("item_id", "version", "item_words").agg(F.map_from_entries(F.collect_list(F.struct("word", numbers))).alias("places"))


def _shared_words(part: Column, places: Column, item_words: Column) -> Column:
    """Length of the longest common subsequence of an item and a part of a
    text. An item's bit is cleared where the subsequence grows by its word, so
    one addition for each word of the text does a whole row of the table."""
    full = F.lit((1 << BITS) - 1)
    start = F.transform(F.sequence(F.lit(0), F.floor((item_words - 1) / BITS).cast("int")), lambda _: full)
    none = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<bigint>").alias("row"))

    def next_row(row: Column, word: Column) -> Column:
        def step(done: Column, k: Column) -> Column:
            old, equal = F.get(row, k), F.get(word, k)
            total = old + old.bitwiseAND(equal) + done["carry"]
            new = total.bitwiseAND(full).bitwiseOR(old.bitwiseAND(F.bitwise_not(equal)))
            return F.struct(F.shiftright(total, BITS).alias("carry"), F.concat(done["row"], F.array(new)).alias("row"))

        return F.aggregate(F.sequence(F.lit(0), F.size(row) - 1), none, step, lambda done: done["row"])

    known = F.filter(F.transform(part, lambda w: F.element_at(places, w)), lambda w: w.isNotNull())
    return F.aggregate(known, start, next_row, lambda row: F.aggregate(row, F.lit(0), lambda n, v: n + BITS - F.bit_count(v)))


def _short_passages(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``id, item_id, shared_words, item_words``: items shorter than a window, word
    for word."""
    sizes = sorted(r[0] for r in items.select(F.size("words")).distinct().collect())
    words = F.col("words")
    known = items.select("item_id", F.size("words").alias("item_words"), F.xxhash64("words").alias("run"))
    none = F.array().cast("array<bigint>")

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - size + 1)
        return F.when(F.size(words) >= size, F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, size)))).otherwise(none)

    held = texts.select("id", _words(F.col("text")).alias("words"))
    held = held.select("id", F.explode(F.array_distinct(F.concat(none, *map(runs, sizes)))).alias("run"))
    return held.join(known, "run").select("id", "item_id", F.col("item_words").alias("shared_words"), "item_words")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id, item_id, shared_words, item_words``: the items that a text holds.

    An item counts if, around a shared window, at least ``MIN_WORDS`` and
    ``MIN_SHARE`` of its words stand in the text in their order (of an item
    with fewer than MIN_WORDS + 2 words, all but two). Case, punctuation and
    white space don't matter; words may be replaced, inserted or missing. Items
    shorter than a window count where all their words follow one another. Null
    and empty texts hold nothing. Rows that share an id count as one document; other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("words"))
    short = items.where(F.size("words").between(1, WINDOW - 1)).distinct()
    items = items.where(F.size("words") >= WINDOW).withColumn("version", F.xxhash64("words")).distinct()
    size = items.agg(F.sum(F.size("words"))).first()[0] or 0
    known = _seeds(items.withColumn("item_words", F.size("words")), "item_id", "version", "item_words").withColumnRenamed("at", "item_at")
    places = _word_places(items)
    if size <= MAX_BROADCAST_WORDS:
        known, places = F.broadcast(known), F.broadcast(places)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hits = _seeds(texts.select("id", _words(F.col("text")).alias("words")), "id").join(known, ["mask", "seed"])
    found = hits.select("id", F.struct("item_id", "version", "item_words", (F.col("at") - F.col("item_at")).alias("shift")).alias("hit")).distinct()
    # written, so that its size decides how the texts are looked up again
    placed = materialize(found.groupBy("id").agg(F.collect_list("hit").alias("hits")), "benchmark-hits").withColumnRenamed("id", "hit_id")
    again = texts.join(placed, F.col("id").eqNullSafe(F.col("hit_id"))).select("id", _words(F.col("text")).alias("words"), "hits")
    margin = F.ceil(F.col("hit.item_words") * MARGIN).cast("int")
    first = F.greatest(F.lit(1), F.col("hit.shift") + 1 - margin)
    part = F.slice("words", first, F.greatest(F.lit(0), F.col("hit.shift") + F.col("hit.item_words") + margin - first + 1))
    parts = again.select("id", "words", F.explode("hits").alias("hit")).select("id", "hit.item_id", "hit.version", part.alias("part"))
    judged = parts.join(places, ["item_id", "version"]).select("id", "item_id", _shared_words(F.col("part"), F.col("places"), F.col("item_words")).alias("shared_words"), "item_words")
    enough = (F.col("shared_words") >= F.least(F.lit(MIN_WORDS), F.col("item_words") - 2)) & (F.col("shared_words") >= MIN_SHARE * F.col("item_words"))
    found = judged.where(enough).unionByName(_short_passages(texts, short))
    best = found.groupBy("id", "item_id").agg(F.max(F.struct("shared_words", "item_words")).alias("best"))
    return best.select("id", "item_id", "best.shared_words", "best.item_words")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document that holds benchmark items: their ids, rising, and the
    most words shared with one of them."""
    found = find_passages(docs, benchmark)
    return found.groupBy(F.col("id").alias("doc_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("shared_words").alias("shared_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark item; all other rows and
    columns stay, rows without an id too."""
    bad = find_passages(docs, benchmark, id_col).select(F.col("id").alias(id_col)).distinct()
    return docs.join(bad, id_col, "left_anti")
