"""Spelling variants of a corpus's words, at most one edit apart.

The vocabulary is sorted, and each word is looked up by walking down the sorted
list: neighbours share a beginning, so one row of the edit matrix serves all words
that begin alike, and a range of words is left as soon as its shared beginning is
more than one edit away. Of a row only the three cells around the diagonal can
matter.

No task holds the whole vocabulary. Two words that are one edit apart agree on
everything before the edit and after it. The words are therefore dealt by the half
that both share, once for each half, and only the other half is compared. A group
that is still large is dealt again by halves of what is left; a group that leaves
one letter open can't hold more words than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.session import materialize

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: Words in a group before it is dealt again.
GROUP_WORDS = 2000
#: Words looked up at a time.
LOOKUPS = 4000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the words of whole texts that are long and frequent enough.

    A word is an unbroken run of Latin letters; only A-Z are lower-cased. Null
    and empty texts have none; repeated rows count each time.
    """
    words = F.explode(F.regexp_extract_all(F.translate(F.col(text_col), _UPPER, _LOWER), F.lit(WORD), F.lit(0)))
    counts = docs.select(words.alias("word")).where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _dealt(words: DataFrame) -> DataFrame:
    """``words`` by the places ``low`` to ``high`` (excluded) at which the longer
    of two words may have its edit. ``size`` is the length of that word."""
    size = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    whole = words.select("word", "n", size).select("*", F.lit(0).alias("low"), F.col("size").alias("high"))
    return _keyed(_halves(whole))


def _halves(rows: DataFrame) -> DataFrame:
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    parts = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    return rows.select("word", "n", "size", F.inline(parts))


def _keyed(rows: DataFrame) -> DataFrame:
    """With the letters that a group shares, and those between them."""
    after = F.col("size") - F.col("high")
    shared = F.concat_ws(" ", "size", "low", F.left("word", F.col("low")), F.right("word", after))
    between = F.substr("word", F.col("low") + 1, F.length("word") - F.col("low") - after)
    return rows.select("word", "n", "size", "low", "high", shared.alias("shared"), between.alias("between"))


class _SortedWords:
    """A sorted list of strings that is searched for others one edit away."""

    def __init__(self, words: list[str], groups: np.ndarray):
        """``groups`` rise with the words; only words of one group are compared."""
        self.size = np.array([len(w) for w in words], dtype=np.int64)
        self.at = np.concatenate(([0], np.cumsum(self.size)))
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.letters = np.concatenate((self.letters, np.zeros(1, np.uint32)))
        self.starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        self.ends = np.concatenate((self.starts[1:], [len(words)]))
        self.group = np.repeat(np.arange(len(self.starts)), self.ends - self.starts)
        # places where a new beginning starts, by the letters shared with the word before
        shared = self._shared_with_previous()
        order = np.argsort(shared, kind="stable")
        self.places, self.by_size = order, np.searchsorted(shared[order], np.arange(self.size.max(initial=0) + 2))

    def _shared_with_previous(self) -> np.ndarray:
        n = len(self.size)
        shared = np.zeros(n, dtype=np.int64)
        open_ = np.setdiff1d(np.arange(1, n), self.starts)
        depth = 0
        while len(open_):
            open_ = open_[(self.size[open_] > depth) & (self.size[open_ - 1] > depth)]
            open_ = open_[self.letters[self.at[open_] + depth] == self.letters[self.at[open_ - 1] + depth]]
            depth += 1
            shared[open_] = depth
        shared[self.starts] = -1
        return shared

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the words at the places ``asked``: pairs of places one edit apart.

        All lookups go down together. Each holds ranges of words with the same
        first ``depth`` letters and, for them, the edits up to one letter less
        than ``depth``, as many and one more of the word looked up.
        """
        word, low, high = asked, self.starts[self.group[asked]], self.ends[self.group[asked]]
        less, same, more = np.full(len(asked), 2), np.zeros(len(asked), np.int64), np.ones(len(asked), np.int64)
        found, depth = [], 0
        while len(word):
            whole = self.size[low] == depth  # the shortest word of a range comes first
            edits = np.select([self.size[word] == depth - 1, self.size[word] == depth, self.size[word] == depth + 1], [less, same, more], 2)
            hit = whole & (edits == 1)
            found.append((word[hit], low[hit]))
            low = low + whole
            going = low < high
            word, low, high, less, same, more = (v[going] for v in (word, low, high, less, same, more))
            # cut the ranges where the next letter changes
            cuts = self.places[self.by_size[depth] : self.by_size[depth + 1]]
            first, last = np.searchsorted(cuts, low, side="right"), np.searchsorted(cuts, high)
            parts = last - first + 1
            row = np.repeat(np.arange(len(word)), parts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            padded = np.concatenate((cuts, [0]))
            start = np.where(nth == 0, low[row], padded[first[row] + nth - 1])
            end = np.where(nth == parts[row] - 1, high[row], padded[np.minimum(first[row] + nth, len(cuts))])
            word, less, same, more = word[row], less[row], same[row], more[row]
            # the next row of the edit matrix
            letter, size = self.letters[self.at[start] + depth], self.size[word]
            own = lambda place: self.letters[np.clip(self.at[word] + place, 0, len(self.letters) - 1)]
            new_less = np.minimum(same + 1, less + (own(depth - 1) != letter)) if depth else same + 1
            new_same = np.minimum.reduce([same + (own(depth) != letter), more + 1, new_less + 1])
            new_same = np.where(size > depth, new_same, 2)
            new_more = np.where(size > depth + 1, np.minimum(more + (own(depth + 1) != letter), new_same + 1), 2)
            close = np.minimum.reduce([new_less, new_same, new_more]) <= 1
            word, low, high = word[close], start[close], end[close]
            less, same, more = (np.minimum(v[close], 2) for v in (new_less, new_same, new_more))
            depth += 1
        return tuple(np.concatenate(p) if p else np.zeros(0, np.int64) for p in zip(*found)) if found else (asked[:0], asked[:0])


def _pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    shared = rows.column("shared").to_pylist()
    groups = np.cumsum([0] + [a != b for a, b in zip(shared, shared[1:])])
    words = _SortedWords(rows.column("between").to_pylist(), groups)
    for start in range(0, rows.num_rows, LOOKUPS):
        one, other = words.near(np.arange(start, min(start + LOOKUPS, rows.num_rows)))
        yield pa.RecordBatch.from_arrays(
            [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (
                rows.column("word").take(one), rows.column("n").take(one), rows.column("word").take(other), rows.column("n").take(other))],
            names=["word", "n", "near", "near_n"],
        )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in runs that don't end inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        shared = batch.column("shared")
        last, cut = shared[-1], batch.num_rows
        while cut and shared[cut - 1] == last:
            cut -= 1
        if cut or held and held[-1].column("shared")[-1] != last:
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, n, near, near_n``: all ordered pairs of words that differ by one
    inserted, deleted or replaced letter. ``words`` has each ``word`` once, with
    its number ``n``. A pair may be listed more than once."""
    left, ready = materialize(_dealt(words), "spelling-groups"), []
    while True:
        sizes = left.where("high - low > 1").groupBy("shared").agg(F.count(F.lit(1)).alias("words"))
        large = materialize(sizes.where(F.col("words") > group_words).select("shared"), "large-spelling-groups")
        if large.isEmpty():
            ready.append(left)
            break
        ready.append(left.join(large, "shared", "left_anti"))
        left = materialize(_keyed(_halves(left.join(large, "shared", "left_semi"))), "spelling-groups")
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.unionByName(more)
    rows = rows.select("shared", "between", "word", "n").repartition("shared").sortWithinPartitions("shared", "between")
    run = lambda batches: (pairs for table in _whole_groups(batches) for pairs in _pairs(table))
    return rows.mapInArrow(run, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word ends. Every round
    doubles the steps, and a form is at least twice as frequent as its word."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if moved.where("next is not null").isEmpty():
            return links
        links = moved.drop("next")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root``, one row for each of ``words``.

    ``n_near`` counts the words one edit away. The most frequent of them, of
    equals the first in the order of code points, is the word's form if it is at
    least ``times`` as frequent; else form and ``form_n`` are null. ``root`` is
    the end of the chain of forms, the word itself if it has none. Other columns
    are ignored; an empty table gives an empty one.
    """
    words = materialize(words.select("word", F.col("n").cast("long").alias("n")), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    pairs = near_words(words).distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = materialize(words.join(pairs, "word", "left"), "near-words")
    is_form = F.col("best.form_n") >= times * F.col("n")
    found = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, F.col("best.form_n")).alias("form_n"),
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
