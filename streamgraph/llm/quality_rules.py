"""Quality rules: ordered lists of threshold conditions, learned from labelled
documents and applied as plain Spark conditional expressions.

Sequential covering: a rule grows one threshold at a time on two thirds of the
labelled documents, each time by the condition with the highest information
gain, is pruned on the last third, and is kept if it is precise there. The
documents it covers are removed and the next rule is grown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.llm.batches import map_texts
from streamgraph.llm.shingles import shingle_hashes, word_hashes

#: Words of the windows whose repetition counts.
WINDOW = 8
#: The least number of words, and the largest share of repeated ones.
MIN_WORDS = 20
MAX_REPEATED = 0.30
#: Labelled documents that a rule list is learned from, at most.
MAX_LABELLED = 20_000
#: The least precision of a rule, and of rejected documents it must cover.
MIN_PRECISION = 0.95
MIN_COVERED = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares that rules may set thresholds on; all lie between 0 and 1 but the
#: mean word length.
FEATURES = [
    "mean_word_chars", "symbol_share", "upper_share", "digit_share", "exclamation_share",
    "pipe_share", "punctuation_share", "dup_line_share", "repeat_share", "distinct_share", "top_word_share",
]
STATS_SCHEMA = ", ".join([f"{c} long" for c in COUNTS] + [f"{f} double" for f in FEATURES])

_SYMBOLS = frozenset(b"#*$%&|<>")
_CLASSES = {
    "symbol": _SYMBOLS,
    "upper": frozenset(range(65, 91)),
    "digit": frozenset(range(48, 58)),
    "exclamation": frozenset(b"!?"),
    "pipe": frozenset(b"|"),
    "punctuation": frozenset(b".,;:!?"),
}
_TABLES = {name: np.isin(np.arange(256), list(members)) for name, members in _CLASSES.items()}
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BLANKS = " \t\n\x0b\x0c\r"


def _repeated_words(words: np.ndarray) -> int:
    """Words inside some window that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    windows = shingle_hashes(words, WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    if not repeated.any():
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _repeated_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines)), len(lines)


def text_stats(texts: list[str | None]) -> list[dict[str, float]]:
    """The counts and shares of each text; a null text counts as empty."""
    texts = [t or "" for t in texts]
    words, bounds = word_hashes(texts, lower=False)
    out = []
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        bytes_seen = np.bincount(data, minlength=256)
        chars = int(bytes_seen[:128].sum() + bytes_seen[192:].sum())  # without UTF-8 continuation bytes
        word_chars = chars - int(bytes_seen[_SPACE].sum())
        n, own = int(b - a), words[a:b]
        seen = {name: int(bytes_seen[table].sum()) for name, table in _TABLES.items()}
        dup_lines, lines = _repeated_lines(text)
        repeats = _repeated_words(own)
        counts = np.unique(own, return_counts=True)[1] if n else np.zeros(0, dtype=np.int64)
        share = lambda value, of: value / of if of else 0.0
        out.append({
            "n_words": n, "word_chars": word_chars, "n_symbols": seen["symbol"], "n_dup_lines": dup_lines, "n_repeat_words": repeats,
            "mean_word_chars": share(word_chars, n), "dup_line_share": share(dup_lines, lines), "repeat_share": share(repeats, n),
            "distinct_share": share(len(counts), n), "top_word_share": share(int(counts.max(initial=0)), n),
            **{f"{name}_share": share(seen[name], word_chars) for name in _CLASSES},
        })
    return out


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row, stats``: each row as a struct, with the statistics of its text."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    stats_type = pa.struct([(c, pa.int64()) for c in COUNTS] + [(f, pa.float64()) for f in FEATURES])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        stats = pa.array(text_stats(batch.column("text").to_pylist()), type=stats_type)
        yield pa.RecordBatch.from_arrays([batch.column("row"), stats], names=["row", "stats"])

    return map_texts(rows, "text", run, f"row {row_type}, stats struct<{STATS_SCHEMA.replace(' long', ':long').replace(' double', ':double')}>")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


Rule = list[Condition]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    hit = np.ones(len(x), dtype=bool)
    for feature, above, threshold in rule:
        values = x[:, FEATURES.index(feature)]
        hit &= values > threshold if above else values <= threshold
    return hit


def _best_condition(x: np.ndarray, y: np.ndarray) -> tuple[float, Condition] | None:
    """The threshold with the highest gain of information about ``y``."""
    total, positive = len(y), int(y.sum())
    if not positive or positive == total:
        return None
    before, best = np.log2(positive / total), None
    for k, feature in enumerate(FEATURES):
        order = np.argsort(x[:, k], kind="stable")
        values, hits = x[order, k], np.cumsum(y[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        for above in (False, True):
            p = positive - hits[cuts] if above else hits[cuts]
            n = total - cuts - 1 if above else cuts + 1
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
            i = int(np.argmax(gain))
            if gain[i] > 0 and (best is None or gain[i] > best[0]):
                middle = float(values[cuts[i]] + values[cuts[i] + 1]) / 2
                best = (float(gain[i]), Condition(feature, above, middle))
    return best


def _grow(x: np.ndarray, y: np.ndarray) -> Rule:
    rule: Rule = []
    while found := _best_condition(x[hit := _covers(rule, x)], y[hit]):  # each covers fewer rows
        rule.append(found[1])
    return rule


def _precision(rule: Rule, x: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    hit = _covers(rule, x)
    return (float(y[hit].mean()), int(y[hit].sum())) if hit.any() else (0.0, 0)


def learn_rules(x: np.ndarray, y: np.ndarray) -> list[Rule]:
    """A decision list for ``y`` (1: reject) over rows of FEATURES. Rows with
    equal values are told apart by nothing, so ties don't change the rules."""
    last = np.arange(len(y)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(y), dtype=bool)
    while y[left & ~last].sum() >= MIN_COVERED:
        rule = _grow(x[left & ~last], y[left & ~last])
        check_x, check_y = x[left & last], y[left & last]
        worth = lambda r: (_precision(r, check_x, check_y)[0] >= MIN_PRECISION, _precision(r, check_x, check_y)[1], -len(r))
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        hit = left & _covers(rule, x)
        if not rule or not worth(rule)[0] or y[hit].sum() < MIN_COVERED or y[hit].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule], stats: str = "stats") -> Column:
    """Number (from 1) of the first rule that rejects a row, or null."""
    out = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        test = F.lit(True)
        for feature, above, threshold in rules[number - 1]:
            value = F.col(stats)[feature]
            test &= value > threshold if above else value <= threshold
        out = F.when(test, F.lit(number)).otherwise(out)
    return out


def base_failed(stats: str = "stats") -> Column:
    """Fewer than MIN_WORDS words, or too many in repeated windows."""
    s = F.col(stats)
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > round(100 * MAX_REPEATED) * s["n_words"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules that reject what ``labels`` mark 0, from the statistics of at
    most ``max_labelled`` documents, those whose ids hash lowest. Rows without
    an id or label don't count; without labels of both kinds, no rules."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    usable = measure(sample).where(~base_failed())
    rows = usable.select(F.xxhash64("row.id").alias("key"), "row.label", *[f"stats.{f}" for f in FEATURES]).toPandas()
    rows = rows.sort_values(["key", "label", *FEATURES])
    return learn_rules(rows[FEATURES].to_numpy(dtype=float), (rows["label"] == 0).to_numpy(dtype=int))


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``row, stats, base_failed, rule, kept`` for each row of ``docs``.

    ``rule`` numbers the learned rule that rejects the row. Null and empty
    texts have no words and fail. Columns of ``docs`` stay inside ``row``, so
    their names can't clash; repeated rows are judged each.
    """
    judged = measure(docs, text_col).withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
