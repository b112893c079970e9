"""User code with keyed state on a stream: ordered reducers, and processors with
a timer and output of their own."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType


def process_by_key(
    rows: DataFrame,
    on_rows: Callable,
    state_schema: str,
    output_schema: str,
    on_timer: Callable | None = None,
    timer_ms: int = 1000,
    key: str = "key",
    order: tuple[str, ...] = ("partition", "offset"),
    record_time: str | None = None,
    lateness: str = "1 hour",
) -> DataFrame:
    """Run a user's processor on every key of a streaming DataFrame.

    ``on_rows(key, rows, state)`` gets a key's new rows of a micro-batch, as
    named tuples sorted by ``order``, and the key's state, a tuple or None.
    It returns the new state (None forgets the key) and a list of output rows.
    ``on_timer(key, state)`` returns the same; it is called in the first
    micro-batch after each ``timer_ms`` of processing time, whether or not
    the key has new rows. Spark keeps the state, so a restarted query goes on
    from it. One key's rows of one micro-batch must fit in memory.
    With ``record_time``, the name of a timestamp column, timers follow that
    column instead of the clock. A key's timer is due ``timer_ms`` after its
    latest row and runs once the rows of all keys, less ``lateness``, have
    passed that time. Spark drops rows that are later than ``lateness``.

    With a timer by the clock, Spark plans micro-batches without new rows too, so a query
    triggered "available-now" does not end; use ``{"once": True}`` for one batch.
    """
    names = StructType.fromDDL(output_schema).names
    if record_time:
        rows = rows.withWatermark(record_time, lateness).withColumn("_ms", F.unix_millis(record_time))

    def run(group, frames, store):
        now = store.getCurrentWatermarkMs() if record_time else store.getCurrentProcessingTimeMs()
        *state, due = store.get if store.exists else (None,)
        state, out = tuple(state) if store.exists else None, []
        if not store.hasTimedOut:
            batch = pd.concat(list(frames), ignore_index=True).sort_values(list(order), kind="stable")
            if record_time:
                due = max(due or 0, int(batch.pop("_ms").max()) + timer_ms)
            state, out = on_rows(group[0], list(batch.itertuples(index=False)), state)
        if on_timer and state is not None and due is not None and now >= due:
            state, more = on_timer(group[0], state)
            out, due = [*out, *more], None
        if state is not None:
            due = due or now + timer_ms
            store.update((*state, due))
            if on_timer and record_time:
                store.setTimeoutTimestamp(due)
            elif on_timer:
                store.setTimeoutDuration(max(1, due - now))
        elif store.exists:
            store.remove()
        yield pd.DataFrame(out, columns=names, dtype=object)

    timer = GroupStateTimeout.EventTimeTimeout if record_time else GroupStateTimeout.ProcessingTimeTimeout
    timeout = timer if on_timer else GroupStateTimeout.NoTimeout
    return rows.groupBy(key).applyInPandasWithState(run, output_schema, f"{state_schema}, timer_due long", "update", timeout)


def reduce_by_key(rows: DataFrame, step: Callable, state_schema: str, key: str = "key", order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Fold each key's rows, in order, by ``step(state, row)``, which returns
    the new state as a tuple; the state before the first row is None. Every
    micro-batch gives the new state of the keys in it, after the key."""

    def on_rows(name, batch, state):
        for row in batch:
            state = step(state, row)
        return state, [(name, *state)]

    key_type = rows.schema[key].dataType.simpleString()
    return process_by_key(rows, on_rows, state_schema, f"`{key}` {key_type}, {state_schema}", key=key, order=order)
