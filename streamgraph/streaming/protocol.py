"""The running minimum's original text protocol as a stateful stream.

The protocol is an order-dependent fold (an error nests every later value
into the state), so it runs as an ordered reducer: each micro-batch's
rows of a key are gathered, sorted by (partition, offset) and folded onto the
key's stored text. Spark shuffles by key and keeps the state;
the fold itself is the small helper :func:`fold_step`.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamgraph.functions.clock import STAMP_PATTERN
from streamgraph.sources.tables import RECORD_ID
from streamgraph.sources.topics import KafkaTopic, stream_records
from streamgraph.streaming.runner import checkpoint_for, start_foreach_batch
from streamgraph.streaming.stateful import reduce_by_key

_LONG = re.compile(r"[+-]?[0-9]+\Z", re.ASCII)
_MIN_LONG, _MAX_LONG = -(1 << 63), (1 << 63) - 1

STATE_SCHEMA = "state string, records long, errors long, error_value string, error_partition int, error_offset long"


class Fold(NamedTuple):
    """A key's state: the text before its first error, and that error."""

    state: str
    records: int = 1
    errors: int = 0
    error_value: str | None = None
    error_partition: int | None = None
    error_offset: int | None = None


def _split(text: str) -> list[str]:
    """Split on ``_`` like the JVM: trailing empty fields dropped, ``""`` is ``[""]``."""
    if text == "":
        return [""]
    parts = text.split("_")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _number(field: str | None) -> int | None:
    if field is None or not _LONG.match(field):
        return None
    n = int(field)
    return n if _MIN_LONG <= n <= _MAX_LONG else None


def fold_step(fold: Fold | None, value: str, stamp: str, partition: int = 0, offset: int = 0) -> Fold:
    """One step of the protocol: the new state after ``value`` arrives. An
    error is never left, so from then on only its count grows."""
    if fold is None:
        return Fold(value)
    if fold.errors:
        return fold._replace(records=fold.records + 1, errors=fold.errors + 1)
    s, v = _split(fold.state), _split(value)
    ns, nv = _number(s[0] if s else None), _number(v[0] if v else None)
    winner, n = (s, ns) if ns is not None and nv is not None and ns <= nv else (v, nv)
    if ns is None or nv is None or len(winner) < 2:
        return Fold(fold.state, fold.records + 1, 1, value, partition, offset)
    return Fold(f"{n}_{winner[1]}_end:{stamp}", fold.records + 1)


def _step(state: tuple | None, row) -> Fold:
    return fold_step(Fold(*state) if state else None, row.value, row.stamp, row.partition, row.offset)


def text_protocol_stream(
    spark: SparkSession, source, target, checkpoint=None, trigger=None, clock: str | None = "timestamp",
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Run the text protocol over a topic from its oldest record and publish
    every updated state. ``clock`` names the column stamping winners (record
    time by default); None stamps with processing time."""
    from streamgraph.sinks.topics import publish_batch

    cp = checkpoint_for(spark, "text_protocol", checkpoint)
    recs = stream_records(spark, source, "earliest", cp, max_files_per_trigger)
    if not isinstance(source, KafkaTopic):
        recs = recs.dropDuplicates(RECORD_ID)
    stamp = F.date_format(F.col(clock) if clock else F.current_timestamp(), STAMP_PATTERN)
    rows = recs.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "key", "value", "partition", "offset", stamp.alias("stamp")
    )
    states = reduce_by_key(rows, _step, STATE_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, target, batch.columns)

    return start_foreach_batch(states, publish, cp, trigger, "update")
