"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Sequences of words are counted as 64-bit hashes. The counts are dealt by ranges of
the hash, so that a frequent word or context is spread over all shards, and each
shard is stored as sorted arrays. Workers map these files into memory and look up
the sequences of many texts at once, in order.

The model is a folder that the driver and all executors see under one path, such as
a network mount. Only the pages that lookups touch are read, and the machines' page
cache keeps them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.llm.batches import slices
from streamgraph.llm.shingles import mix, word_hashes
from streamgraph.session import materialize, new_folder

#: Words in the longest sequences.
ORDER = 2
#: Bytes of text for each shard, and most rows that a task holds back to add up.
SHARD_BYTES = 16_000_000
HELD_ROWS = 700_000
#: Characters of text that a task turns into hashes at once.
SLICE_CHARS = 1_000_000

_BEGIN, _END = np.uint64(0x5BF03635D1D9E1B7), np.uint64(0x1F83D9ABFB41BD6B)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Used where a corpus has too few rare sequences to estimate a discount.
DISCOUNTS = (0.5, 1.0, 1.5)


def _keys(grams: np.ndarray) -> np.ndarray:
    """A hash for each column of ``grams``, a sequence of word hashes."""
    total = np.full(grams.shape[1], len(grams), dtype=np.uint64)
    for words in grams:
        total = mix(total * _STEP + words)
    return total


def _add_up(keys: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One column for each key, in order, with the sums of its ``counts``."""
    if len(keys) == 0:
        return keys, grams, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], grams[:, order[first]], np.add.reduceat(counts[:, order], first, axis=1)


def _tokens(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, an end after each and ``order - 1`` marks
    before it, and the place of each text's first token."""
    words, bounds = word_hashes(texts)
    pads = order - 1
    starts = bounds[:-1] + np.arange(len(texts)) * (pads + 1) + pads
    out = np.full(len(words) + len(texts) * (pads + 1), _BEGIN, dtype=np.uint64)
    sizes = np.diff(bounds)
    out[np.arange(len(words)) + np.repeat(starts - bounds[:-1], sizes)] = words
    out[starts + sizes] = _END
    return out, starts


def _grams(tokens: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """Per token the sequence of ``order`` tokens that ends with it."""
    own = np.ones(len(tokens), dtype=bool)
    for back in range(1, order):
        own[starts - back] = False
    places = np.flatnonzero(own)
    return np.stack([tokens[places - back] for back in reversed(range(order))])


# Tables on their way to a shard: ``kind`` names the table, ``data`` holds the word
# hashes and the counts, one after another and compressed.
_PARTS = "kind string, shard int, data binary"
_PARTS_ARROW = pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("data", pa.binary())])


def _packed(rows: np.ndarray) -> bytes:
    return rows.nbytes.to_bytes(8, "little") + pa.compress(rows.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(memoryview(data)[8:], size, "zstd"), dtype=np.uint64).reshape(columns, -1)


def _parts(kind: str, keys: np.ndarray, grams: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted rows cut into shards, each a range of the keys. Inside a shard, rows
    with the same first word stand together, which compresses well."""
    cuts = np.append(np.searchsorted(keys, _shard_starts(shards)), len(keys))
    rows = []
    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            whole = np.concatenate((grams[:, a:b], counts[:, a:b]))
            rows.append((kind, shard, _packed(whole[:, np.argsort(whole[0])])))
    return pa.RecordBatch.from_pylist([dict(zip(_PARTS_ARROW.names, row)) for row in rows], _PARTS_ARROW)


def _shard_starts(shards: int) -> np.ndarray:
    return np.array([(i << 64) // shards for i in range(shards)], dtype=np.uint64)


def _count(batches: Iterator[pa.RecordBatch], order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Sequences and words of all texts of a task, added up before they leave it."""
    held = {"words": [], f"grams{order}": []}

    def merged(kind: str) -> tuple:
        columns = [np.concatenate(part, axis=-1) for part in zip(*held[kind])]
        held[kind].clear()  # before the sums take as much memory again
        return _add_up(*columns)

    for batch in batches:
        tokens, starts = _tokens(batch.column(0).to_pylist(), order)
        whole = _grams(tokens, starts, order)
        for kind, grams in zip(held, (whole[-1:], whole)):
            held[kind].append(_add_up(_keys(grams), grams, np.ones((1, grams.shape[1]), dtype=np.uint64)))
            if sum(len(p[0]) for p in held[kind]) > HELD_ROWS:
                held[kind] = [merged(kind)]
                if len(held[kind][0][0]) > HELD_ROWS // 2:
                    yield _parts(kind, *held[kind][0], shards)
                    held[kind] = []
    for kind in held:
        if held[kind]:
            yield _parts(kind, *merged(kind), shards)


def _summed(parts: pa.Table, words: int, counts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All parts of one shard as one sorted table."""
    arrays = [_unpacked(d, words + counts) for d in parts.column("data").to_pylist()]
    whole = np.concatenate(arrays, axis=1)
    del arrays
    return _add_up(_keys(whole[:words]), whole[:words], whole[words:])


def _save(folder: str, table: str, shard: int, **columns: np.ndarray) -> None:
    """Write each column as a file of its own. A task that is run again puts
    the same content in its place."""
    for name, values in columns.items():
        path = os.path.join(folder, f"{table}-{name}-{shard}.npy")
        draft = f"{path}.{uuid.uuid4().hex}"
        if values.dtype == np.uint64 and name != "keys":
            values = values.astype(np.min_scalar_type(values.max()))
        with open(draft, "wb") as file:
            np.save(file, values)
        os.replace(draft, path)


#: Numbers kept of each stored shard: its rows, the sum of its counts, and how many
#: counts are 1, 2, 3 and 4.
_NUMBERS = ("rows", "total", "once", "twice", "thrice", "four_times")
_STATS = ", ".join([_PARTS, *[f"{c} long" for c in _NUMBERS]])
_STATS_ARROW = pa.schema([*_PARTS_ARROW, *[(c, pa.int64()) for c in _NUMBERS]])


def _store(parts: pa.Table, folder: str, shards: int) -> pa.Table:
    """Write one shard of sequences or words. For sequences, return what the
    shorter ones and the contexts are counted from."""
    kind, shard = parts.column("kind")[0].as_py(), parts.column("shard")[0].as_py()
    size = 1 if kind == "words" else int(kind.removeprefix("grams"))
    keys, grams, counts = _summed(parts, size, 1)
    counts = counts[0]
    _save(folder, kind, shard, keys=keys, counts=counts)
    out = []
    if kind != "words":
        times = np.stack([counts, counts == 1, counts == 2, counts > 2]).astype(np.uint64)
        out.append(_parts(f"contexts{size}", *_add_up(_keys(grams[:-1]), grams[:-1], times), shards))
        if size > 1:
            one = np.ones((1, len(keys)), dtype=np.uint64)
            out.append(_parts(f"grams{size - 1}", *_add_up(_keys(grams[1:]), grams[1:], one), shards))
    numbers = [len(keys), int(counts.sum()), *[int((counts == n).sum()) for n in (1, 2, 3, 4)]]
    rows = pa.Table.from_batches(out, _PARTS_ARROW).to_pylist()
    return pa.Table.from_pylist([{"kind": kind, "shard": shard, **dict(zip(_NUMBERS, numbers))}, *rows], _STATS_ARROW)


def _store_contexts(parts: pa.Table, folder: str, discounts: dict[int, tuple]) -> pa.Table:
    """Write one shard of contexts: how often each was followed by a word, and the
    share of that which its discounts leave to shorter sequences."""
    kind, shard = parts.column("kind")[0].as_py(), parts.column("shard")[0].as_py()
    size = int(kind.removeprefix("contexts"))
    keys, _, (total, *times) = _summed(parts, size - 1, 4)
    left = sum(d * n for d, n in zip(discounts[size], times)) / total
    _save(folder, kind, shard, keys=keys, totals=total.astype(np.float64), left=left.astype(np.float32))
    return pa.table({"rows": pa.array([len(keys)], pa.int64())})


def _discounts(once: int, twice: int, thrice: int, four_times: int) -> tuple[float, float, float]:
    """What is taken from sequences seen once, twice and more often."""
    if not (once and twice):
        return DISCOUNTS
    y = once / (once + 2 * twice)
    estimates = (1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four_times / thrice if thrice else 0)
    return tuple(d if 0 < d < n else usual for n, (d, usual) in enumerate(zip(estimates, DISCOUNTS), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Where a model's arrays are, and the few numbers that hold for all of it."""

    folder: str
    order: int
    shards: int
    tokens: int
    vocabulary: int
    discounts: dict[int, tuple[float, float, float]]


def _mounted(path: str) -> str:
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"a language model is mapped into memory, so {path} must be a folder that all machines mount")
    return parts.path


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> LanguageModel:
    """Count all sequences of up to ``order`` words and store the model.

    Words are separated by ASCII white space, and A-Z are lower-cased. The end of a
    text counts as a word. Null and empty texts are texts without other words;
    repeated rows count each time; without any rows every text gets a probability
    of 1. The files go when the application ends.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // SHARD_BYTES) or 1
    model = new_folder(spark, "language-model")
    folder = _mounted(model)
    os.makedirs(folder, exist_ok=True)
    count = lambda batches: _count((part for batch in batches for part in slices(batch, "text", SLICE_CHARS)), order, shards)
    parts = texts.mapInArrow(count, _PARTS)
    stats, contexts = {}, []
    for level in range(order, 0, -1):
        store = lambda table: _store(table, folder, shards)
        stored = materialize(parts.groupBy("kind", "shard").applyInArrow(store, _STATS), "sequence-counts")
        sums = stored.where("data is null").groupBy("kind").agg(*[F.sum(c).alias(c) for c in _NUMBERS])
        stats |= {("words" if row.kind == "words" else level): row for row in sums.collect()}
        rest = stored.where("data is not null").select("kind", "shard", "data")
        contexts.append(rest.where(F.col("kind").startswith("contexts")))
        parts = rest.where(F.col("kind").startswith("grams"))
    discounts = {n: _discounts(*stats[n][3:]) if n in stats else DISCOUNTS for n in range(1, order + 1)}
    for each in contexts:
        each.groupBy("kind", "shard").applyInArrow(lambda table: _store_contexts(table, folder, discounts), "rows long").agg(F.sum("rows")).collect()
    words = stats.get("words")
    return LanguageModel(folder, order, shards, words.total if words else 0, words.rows if words else 0, discounts)


class _Lookup:
    """One stored table, its shards mapped into memory when they are first needed."""

    def __init__(self, model: LanguageModel, table: str, columns: list[str]):
        self.model, self.table, self.columns, self.files = model, table, columns, {}

    def _file(self, shard: int) -> list[np.ndarray] | None:
        if shard not in self.files:
            path = lambda name: os.path.join(self.model.folder, f"{self.table}-{name}-{shard}.npy")
            there = os.path.exists(path("keys"))
            self.files[shard] = [np.load(path(c), mmap_mode="r") for c in ("keys", *self.columns)] if there else None
        return self.files[shard]

    def get(self, keys: np.ndarray) -> list[np.ndarray]:
        """The columns' values for sorted ``keys``, 0 where a key isn't stored."""
        out = [np.zeros(len(keys)) for _ in self.columns]
        cuts = np.append(np.searchsorted(keys, _shard_starts(self.model.shards)), len(keys))
        for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a == b or (file := self._file(shard)) is None:
                continue
            stored, *columns = file
            places = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            known = stored[places] == keys[a:b]
            for values, column in zip(out, columns):
                values[a:b][known] = column[places[known]]
        return out


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.words = _Lookup(model, "words", ["counts"])
        self.grams = {n: _Lookup(model, f"grams{n}", ["counts"]) for n in range(1, model.order + 1)}
        self.contexts = {n: _Lookup(model, f"contexts{n}", ["totals", "left"]) for n in range(1, model.order + 1)}

    @staticmethod
    def _look_up(table: _Lookup, grams: np.ndarray) -> list[np.ndarray]:
        keys, places = np.unique(_keys(grams), return_inverse=True)
        return [values[places] for values in table.get(keys)]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Of each column's last word, after those before it."""
        model = self.model
        chance = np.full(grams.shape[1], 1 / (model.vocabulary + 1))
        for size in range(1, model.order + 1):
            part = grams[model.order - size :]
            (count,), (total, left) = self._look_up(self.grams[size], part), self._look_up(self.contexts[size], part[:-1])
            taken = np.array([0.0, *model.discounts[size]])[np.minimum(count, 3).astype(int)]
            known = total > 0
            chance = np.where(known, (count - taken) / np.where(known, total, 1) + left * chance, chance)
        return chance

    def batch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = self.model
        tokens, starts = _tokens(batch.column("text").to_pylist(), model.order)
        grams = _grams(tokens, starts, model.order)
        first = starts - np.arange(1, len(starts) + 1) * (model.order - 1)
        (count,) = self._look_up(self.words, grams[-1:])
        base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
        add = lambda values: np.add.reduceat(values, first)
        score, sizes = add(np.log10(self.probabilities(grams))), np.diff(np.append(first, grams.shape[1]))
        known = add((count > 0).astype(np.int64))
        columns = [sizes, known, add(base), score, 10 ** np.minimum(-score / sizes, 300)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns)], names=["id", "n_tokens", "n_known", "base_score", "score", "perplexity"])


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id, n_tokens, n_known, base_score, score, perplexity``.

    ``score`` is the base-10 logarithm of the text's probability, its end included,
    and ``base_score`` the same from single words with half a count added to each.
    ``n_known`` counts the tokens that training saw. A null or empty text has one
    token, its end. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)  # its files are unmapped when the task ends
        for batch in batches:
            for part in slices(batch, "text", SLICE_CHARS):
                yield from scorer.batch(part)

    out = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return rows.mapInArrow(run, out)
