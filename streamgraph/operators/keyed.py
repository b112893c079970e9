"""Keyed state over topic records, in batch form.

These compute, over a bounded set of records, exactly what the streaming
jobs in :mod:`streamgraph.streaming` keep in their state stores: running
counts, running minimums of readings, latest values and their periodic
snapshots. Record order is ``(partition, offset)``; timestamps only bucket
records in time, they never decide which record is later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.functions import format_stamp, parse_strict_long, split_keep_leading
from streamgraph.operators.scans import DEFAULT_CHUNK_OFFSETS, dense_index, next_in_key, running_aggregates, running_min
from streamgraph.session import materialize

# Reasons a reading is rejected, in the order they are checked.
REJECT_REASONS = ("null_key", "null_value", "bad_number", "no_tag")


def parse_readings(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``n`` (the number), ``tag`` and ``reason`` to records whose value is
    ``<integer>_<tag>``.

    The value is split on ``_`` with trailing empty fields dropped; ``n`` is
    the first field parsed strictly as a 64-bit integer and ``tag`` the second
    field (``+007_a_x`` gives 7 and ``a``). ``reason`` is NULL for a usable
    reading, else the first of :data:`REJECT_REASONS` that applies.
    """
    parts = split_keep_leading(F.col(column), "_")
    n = parse_strict_long(F.get(parts, 0))
    tag = F.get(parts, 1)
    out = df.withColumn("n", n).withColumn("tag", tag)
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col(column).isNull(), F.lit("null_value"))
        .when(F.col("n").isNull(), F.lit("bad_number"))
        .when(F.col("tag").isNull(), F.lit("no_tag"))
    )
    return out.withColumn("reason", reason)


def valid_readings(df: DataFrame) -> DataFrame:
    """Readings the running minimum uses."""
    return parse_readings(df).where(F.col("reason").isNull()).drop("reason")


def rejected_readings(df: DataFrame) -> DataFrame:
    """Readings the running minimum cannot use, with the reason."""
    return parse_readings(df).where(F.col("reason").isNotNull())


def _reading_struct():
    # Ordered by number, then record position: the smallest wins and a tie goes
    # to the earliest record.
    return F.struct(F.col("n"), F.col("partition"), F.col("offset"), F.col("tag"))


def minimum_by_key(readings: DataFrame) -> DataFrame:
    """Per key, the smallest reading with its tag and position.

    A copy of a record is the same struct, so copies need no removal; the
    ``min`` is combined on the map side, so a hot key costs one partial row
    per task.
    """
    m = readings.groupBy("key").agg(F.min(_reading_struct()).alias("m"))
    return m.select("key", "m.n", "m.tag", "m.partition", "m.offset")


def minimum_history(readings: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """For each (distinct) reading, the key's minimum up to and including it."""
    hist = running_min(readings, "key", _reading_struct(), "m", chunk_offsets=chunk_offsets)
    return hist.select(
        "partition", "offset", "key", "n", "tag", F.col("m.n").alias("min_n"), F.col("m.tag").alias("min_tag")
    )


def latest_by_key(records: DataFrame) -> DataFrame:
    """Per non-null key, the value of its last record by (partition, offset).

    A NULL value is a value, not a deletion. Copies are equal, so they need no
    removal, and the aggregate is combined on the map side.
    """
    keyed = records.where(F.col("key").isNotNull())
    last = keyed.groupBy("key").agg(F.max(F.struct("partition", "offset", "value")).alias("l"))
    return last.select("key", "l.value", "l.partition", "l.offset")


def latest_as_of(records: DataFrame, as_of) -> DataFrame:
    """:func:`latest_by_key` over the records whose timestamp is at or before ``as_of``.

    The timestamp filter reaches the Parquet scan.
    """
    ts = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return latest_by_key(records.where(F.col("timestamp") <= ts))


def latest_snapshots(
    records: DataFrame, tick_seconds: int = 1, expand_block: int = 4096
) -> DataFrame:
    """At every tick, every key seen so far with its latest value.

    Records are bucketed by timestamp into ``tick_seconds`` intervals aligned
    to the epoch; the ticks are the buckets holding a record. At tick t a key's
    value is that of its last record (by partition, offset) in its latest
    bucket up to t. The output is one row per tick and key seen by then.

    Plan: reduce to one row per (key, bucket), number the ticks, find each
    key's next tick, then expand the run of ticks each value covers. Long runs
    are cut into blocks of ``expand_block`` ticks and redistributed before the
    final expansion, so a key that stays unchanged for a long time does not
    make one task write its whole run.
    """
    keyed = records.where(F.col("key").isNotNull())
    bucket = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(int(tick_seconds) * 1_000_000)).cast("long")
    per_bucket = keyed.groupBy("key", bucket.alias("bucket")).agg(
        F.max(F.struct("partition", "offset", "value")).alias("l")
    )
    # Both are read by several steps below; write each once.
    per_bucket = materialize(per_bucket, "key_buckets")
    ticks = materialize(dense_index(per_bucket.select("bucket").distinct(), "bucket", "idx"), "ticks")
    n_ticks = ticks.agg(F.count(F.lit(1)).alias("n"))
    runs = (
        per_bucket.join(ticks, "bucket")
        .select("key", F.col("l.value").alias("value"), "idx")
    )
    runs = next_in_key(runs, "key", "idx", "next_idx")
    runs = runs.withColumn(
        "end_idx", F.coalesce(F.col("next_idx"), F.lit(n_ticks.scalar())) - F.lit(1)
    )
    blk = F.lit(int(expand_block))
    blocks = runs.select(
        "key",
        "value",
        "idx",
        "end_idx",
        F.explode(F.sequence(F.floor(F.col("idx") / blk), F.floor(F.col("end_idx") / blk))).alias("b"),
    ).repartition("key", "b")
    # The ticks meet the runs a block at a time, before the rows multiply.
    # Ticks have no gaps in their numbers, so a run is a slice of its block.
    tick_blocks = ticks.groupBy(F.floor(F.col("idx") / blk).alias("b")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("idx", "bucket"))), lambda t: t["bucket"]).alias("ticks")
    )
    first = F.greatest(F.col("idx") - F.col("b") * blk, F.lit(0)).cast("int")
    last = F.least(F.col("end_idx") - F.col("b") * blk, blk - 1).cast("int")
    expanded = blocks.join(tick_blocks, "b").select("key", "value", F.explode(F.slice("ticks", first + 1, last - first + 1)).alias("tick"))
    tick_start = F.timestamp_micros(F.col("tick") * F.lit(int(tick_seconds) * 1_000_000))
    return expanded.select(tick_start.alias("tick_start"), "key", "value")


def last_by_tick(records: DataFrame, tick_seconds: int = 1) -> DataFrame:
    """``key, tick, partition, offset, value``: each key's last record in each
    interval, numbered from the epoch. Records without a key don't count."""
    tick = F.floor(F.unix_micros("timestamp") / F.lit(int(tick_seconds) * 1_000_000)).cast("long")
    last = records.where(F.col("key").isNotNull()).groupBy("key", tick.alias("tick")).agg(F.max(F.struct("partition", "offset", "value")).alias("l"))
    return last.select("key", "tick", "l.partition", "l.offset", "l.value")


def snapshot_changes(old: DataFrame, new: DataFrame, tick_seconds: int = 1) -> DataFrame:
    """The rows of :func:`latest_snapshots` that ``new`` adds or may change.

    Both inputs come from :func:`last_by_tick`, ``old`` from all records so
    far. A tick not seen before gives a row for every key; a late record gives
    new rows for its own key at the ticks from its own on. Of the time before
    the first tick in ``new`` only each key's last value is used.
    """
    micros = F.lit(int(tick_seconds) * 1_000_000)
    start = new.agg(F.min("tick")).first()[0] or 0
    last = old.where(F.col("tick") < start).groupBy("key").agg(F.max(F.struct("tick", "partition", "offset", "value")).alias("l"))
    before = last.select("key", F.lit(start - 1).cast("long").alias("tick"), "l.partition", "l.offset", "l.value")
    rows = before.unionByName(old.where(F.col("tick") >= start)).unionByName(new)
    snapshots = latest_snapshots(rows.withColumn("timestamp", F.timestamp_micros(F.col("tick") * micros)), tick_seconds)
    snapshots = snapshots.withColumn("tick", F.floor(F.unix_micros("tick_start") / micros)).where(F.col("tick") >= start)
    known = old.where(F.col("tick") >= start).select("tick", F.lit(True).alias("known")).distinct()
    changed = new.groupBy("key").agg(F.min("tick").alias("changed_from"))
    rows = snapshots.join(known, "tick", "left").join(changed, "key", "left")
    return rows.where(F.col("known").isNull() | (F.col("tick") >= F.col("changed_from"))).select("tick_start", "key", "value")


def _protocol_scan(records: DataFrame, clock: str | None, chunk_offsets: int) -> DataFrame:
    """Per record, what the text protocol's state depends on.

    Rules, per key in record order (partition, offset), null keys and values
    skipped:

    * the first value becomes the state as is, unchecked and unstamped;
    * later, the state and the new value are split on ``_`` and their first
      fields parsed as integers; the smaller wins (a tie keeps the state) and
      the state becomes ``<number>_<winner's tag>_end:<stamp>``;
    * if either number does not parse, or the winner has no tag, the state
      becomes ``Not valid value v1 = <state>  v2 = <value>``; that text never
      parses, so the key stays in error and the text nests on every record.

    The fold is not evaluated record by record: one two-level scan gives each
    record the running minimum with and without it, the previous stamp, the
    key's first record and its own position. The nested text, which would
    grow with every record, is kept as the state before the first error and
    the number of errors; these and the values since then rebuild it.
    """
    r = parse_readings(records.where(F.col("key").isNotNull() & F.col("value").isNotNull()))
    stamp_col = F.col(clock) if clock else F.current_timestamp()
    r = r.withColumn("_stamp", format_stamp(stamp_col))
    valid = F.when(F.col("n").isNotNull(), _reading_struct())
    r = running_aggregates(
        r,
        "key",
        [
            ("m", "min", valid, True),
            ("m_before", "min", valid, False),
            ("prev", "max", F.struct("partition", "offset", "_stamp"), False),
            ("first", "min", F.struct("partition", "offset", F.col("n").isNull().alias("bad"), "value"), True),
            ("i", "count", None, True),
        ],
        chunk_offsets=chunk_offsets,
    )
    is_error = (F.col("i") >= 2) & (
        F.col("n").isNull() | F.col("first.bad") | F.col("m").isNull() | F.col("m.tag").isNull()
    )
    stamped = F.concat(F.col("m.n").cast("string"), F.lit("_"), F.col("m.tag"), F.lit("_end:"), F.col("_stamp"))
    before = F.when(F.col("i") == 2, F.col("first.value")).otherwise(
        F.concat(F.col("m_before.n").cast("string"), F.lit("_"), F.col("m_before.tag"), F.lit("_end:"), F.col("prev._stamp"))
    )
    state = F.when(F.col("i") == 1, F.col("value")).otherwise(stamped)
    return r.select(
        "key", "partition", "offset", "value", "i", state.alias("state"),
        F.when(is_error, F.struct("i", before.alias("state"), "value", "partition", "offset")).alias("e"),
    )


def minimum_text_protocol(
    records: DataFrame, clock: str | None = "timestamp", chunk_offsets: int = DEFAULT_CHUNK_OFFSETS
) -> DataFrame:
    """Final state per key of the running minimum in its original text form.

    Columns: key; state, the text before the first error or the whole text if
    there is none; records, the values folded; errors, the messages nested in
    the text; and the value that caused the first one, with its partition and
    offset. ``clock`` names the column whose time stamps a winner (the record
    timestamp by default); None uses the current time.
    """
    last = F.max(F.struct("i", "state")).alias("last")
    per_key = _protocol_scan(records, clock, chunk_offsets).groupBy("key").agg(last, F.min("e").alias("e"))
    return per_key.select(
        "key",
        F.when(F.col("e").isNull(), F.col("last.state")).otherwise(F.col("e.state")).alias("state"),
        F.col("last.i").alias("records"),
        F.coalesce(F.col("last.i") - F.col("e.i") + 1, F.lit(0)).cast("long").alias("errors"),
        F.col("e.value").alias("error_value"),
        F.col("e.partition").alias("error_partition"),
        F.col("e.offset").alias("error_offset"),
    )


def minimum_text_history(
    records: DataFrame, clock: str | None = "timestamp", chunk_offsets: int = DEFAULT_CHUNK_OFFSETS
) -> DataFrame:
    """The text protocol's state after each record: ``partition, offset, key,
    value, errors, state``, with errors and state as in
    :func:`minimum_text_protocol`."""
    scan = materialize(_protocol_scan(records, clock, chunk_offsets), "protocol_scan")
    first = materialize(scan.groupBy("key").agg(F.min("e").alias("first")).where("first is not null"), "protocol_errors")
    errors = F.greatest(F.lit(0), F.coalesce(F.col("i") - F.col("first.i") + 1, F.lit(0))).cast("long")
    return scan.join(first, "key", "left").select(
        "partition", "offset", "key", "value", errors.alias("errors"),
        F.when(errors > 0, F.col("first.state")).otherwise(F.col("state")).alias("state"),
    )
