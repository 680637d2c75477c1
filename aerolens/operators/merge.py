"""Keyed merges of a batch into a stored table.

Every merge is one aggregation over the union of stored and batch rows,
grouped by the key: the winner per key is picked with ``max_by`` / ``min_by``
on an ordering struct.  Repeated copies of a hot key are collapsed before the
shuffle, and no row ever has to see all rows of its key at once.  Facts of
dates that the batch doesn't touch bypass the aggregation, so history is
neither shuffled nor sorted.

Fact rows carry the envelope of the batch row they came from (fetch time,
sensor position, result position).  A stored row without an envelope predates
the envelope and loses to any batch row; otherwise the later envelope wins.
The merge is therefore idempotent and order-independent: merging a batch
twice, or in pieces, gives the same table as merging it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aerolens.schemas import READING_COLUMNS, READING_KEY

ENVELOPE_COLUMNS = ["src_fetched_at", "src_sensor_pos", "src_result_pos"]


def _payload(columns: list[str]) -> F.Column:
    return F.struct(*[F.col(c) for c in columns])


def with_envelope(batch: DataFrame) -> DataFrame:
    """Batch readings renamed to stored fact columns plus their envelope."""
    return batch.select(*READING_COLUMNS,
                        F.col("fetched_at").alias("src_fetched_at"),
                        F.col("sensor_pos").alias("src_sensor_pos"),
                        F.col("result_pos").alias("src_result_pos"))


def ensure_envelope(stored: DataFrame) -> DataFrame:
    """Stored facts with envelope columns, NULL where a row has none."""
    types = {"src_fetched_at": "timestamp", "src_sensor_pos": "int", "src_result_pos": "int"}
    out = stored
    for c in ENVELOPE_COLUMNS:
        if c not in stored.columns:
            out = out.withColumn(c, F.lit(None).cast(types[c]))
    return out.select(*READING_COLUMNS, *ENVELOPE_COLUMNS)


def _by_date(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored facts of the dates that the batch holds, and all others.

    The dates are broadcast: there are no more of them than days in the calendar.
    """
    dates = F.broadcast(batch.select(F.to_date("datetime").alias("__date")).distinct())
    dated = ensure_envelope(stored).withColumn("__date", F.to_date("datetime"))
    return tuple(dated.join(dates, "__date", how).drop("__date") for how in ("left_semi", "left_anti"))


def upsert_into_history(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`upsert_readings` that regroups only the dates of the batch."""
    touched, others = _by_date(stored, batch)
    return others.unionByName(upsert_readings(touched, batch))


def insert_into_history(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`insert_ignore_readings` that regroups only the dates of the batch."""
    touched, others = _by_date(stored, batch)
    return others.unionByName(insert_ignore_readings(touched, batch))


def upsert_readings(stored: DataFrame, batch: DataFrame, with_origin: bool = False) -> DataFrame:
    """Merges batch readings into stored facts; the latest row per key wins.

    ``batch`` holds flattened readings (fact columns and envelope).  A winning
    batch row replaces the stored row whole, NULLs included.  Keys only
    stored stay unchanged.  The result keeps the envelope columns.
    ``with_origin`` adds ``origin``, computed in the same aggregation:
    'inserted' (new key), 'updated' (a batch row won with other values),
    'unchanged' (a batch row won with the stored values) or 'kept' (no batch
    row, or a stored row with a later envelope won).
    """
    payload = [c for c in READING_COLUMNS if c not in READING_KEY]
    incoming = with_envelope(batch).withColumn("__src", F.lit(1))
    current = ensure_envelope(stored).withColumn(
        "__src", F.when(F.col("src_fetched_at").isNull(), F.lit(0)).otherwise(F.lit(1)))
    both = current.withColumn("__new", F.lit(False)).unionByName(
        incoming.withColumn("__new", F.lit(True)))
    # On a full tie (a rerun meets its own earlier row) the batch row wins,
    # so the outcome is 'unchanged' rather than either label by chance.
    order = F.struct("__src", *ENVELOPE_COLUMNS, "__new")
    aggs = [F.max_by(_payload(payload + ENVELOPE_COLUMNS + ["__new"]), order).alias("__w")]
    if with_origin:
        aggs.append(F.max(F.when(~F.col("__new"), _payload(payload))).alias("__old"))
    merged = both.groupBy(*READING_KEY).agg(*aggs)
    out = [*READING_KEY, *[F.col(f"__w.{c}").alias(c) for c in payload + ENVELOPE_COLUMNS]]
    if with_origin:
        won_by_batch = F.col("__w.__new")
        same = F.col("__old").eqNullSafe(F.struct(*[F.col(f"__w.{c}").alias(c) for c in payload]))
        out.append(F.when(F.col("__old").isNull(), F.lit("inserted"))
                   .when(~won_by_batch, F.lit("kept"))
                   .when(same, F.lit("unchanged"))
                   .otherwise(F.lit("updated")).alias("origin"))
    return merged.select(*out)


def insert_ignore_readings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Inserts only unseen keys; the stored row, then the first batch row, wins."""
    payload = [c for c in READING_COLUMNS if c not in READING_KEY]
    incoming = with_envelope(batch).withColumn("__src", F.lit(1))
    current = ensure_envelope(stored).withColumn("__src", F.lit(0))
    both = current.unionByName(incoming)
    order = F.struct("__src", *ENVELOPE_COLUMNS)
    merged = both.groupBy(*READING_KEY).agg(
        F.min_by(_payload(payload + ENVELOPE_COLUMNS), order).alias("__w"))
    return merged.select(*READING_KEY, *[F.col(f"__w.{c}").alias(c)
                                         for c in payload + ENVELOPE_COLUMNS])


def _origin(columns: list[str]) -> F.Column:
    """'inserted', 'updated', 'unchanged' or 'kept': what a merge did to a key's row."""
    before = F.max(F.when(F.col("__src") == 0, _payload(columns)))
    after = F.max(F.when(F.col("__src") == 1, _payload(columns)))
    return (F.when(before.isNull(), F.lit("inserted")).when(after.isNull(), F.lit("kept"))
            .when(before.eqNullSafe(after), F.lit("unchanged")).otherwise(F.lit("updated")))


def upsert_rows(stored: DataFrame, batch: DataFrame, key: list[str],
                with_origin: bool = False) -> DataFrame:
    """Replaces stored rows by batch rows of the same key; inserts new keys.

    ``batch`` must hold one row per key and the stored table's columns.
    ``with_origin`` adds a column ``origin`` telling inserted, updated,
    unchanged and kept keys apart, computed in the same aggregation.
    """
    cols = stored.columns
    both = (stored.select(*cols).withColumn("__src", F.lit(0))
            .unionByName(batch.select(*cols).withColumn("__src", F.lit(1))))
    payload = [c for c in cols if c not in key]
    aggs = [F.max_by(_payload(payload), F.col("__src")).alias("__w")]
    if with_origin:
        aggs.append(_origin(payload).alias("origin"))
    merged = both.groupBy(*key).agg(*aggs)
    return merged.select(*key, *[F.col(f"__w.{c}").alias(c) for c in payload],
                         *(["origin"] if with_origin else []))


def upsert_columns(stored: DataFrame, batch: DataFrame, key: list[str],
                   columns: list[str], with_origin: bool = False) -> DataFrame:
    """Updates only ``columns`` from the batch and keeps the stored rest.

    A batch value replaces the stored one even when it is NULL.  New keys
    are inserted with NULL in the columns the batch does not supply.
    ``with_origin`` adds the ``origin`` column as in :func:`upsert_rows`.
    """
    cols = stored.columns
    kept = [c for c in cols if c not in key and c not in columns]
    stored_side = stored.select(*cols).withColumn("__src", F.lit(0))
    batch_side = batch.select(*key, *columns)
    for c in kept:
        batch_side = batch_side.withColumn(c, F.lit(None).cast(stored.schema[c].dataType))
    both = stored_side.unionByName(batch_side.withColumn("__src", F.lit(1)))
    aggs = [F.max_by(F.col(c), F.col("__src")).alias(c) for c in columns]
    aggs += [F.max(F.when(F.col("__src") == 0, F.col(c))).alias(c) for c in kept]
    if with_origin:
        aggs.append(_origin(columns).alias("origin"))
    return both.groupBy(*key).agg(*aggs).select(*cols, *(["origin"] if with_origin else []))


def facts_only(df: DataFrame) -> DataFrame:
    """The seven stored fact columns, envelope dropped."""
    return df.select(*READING_COLUMNS)
