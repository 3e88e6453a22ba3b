"""The order dimension with its full history, kept batch by batch, for reports as of any past moment."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergrid.operators.clean import clean_export
from ordergrid.operators.dedup import one_per_key
from ordergrid.schema import STAR_COLUMNS
from ordergrid.sources.versioned import VersionedTables

ATTRIBUTES = [name for name, _ in STAR_COLUMNS["dim_order"] if name != "order_id"]


def order_states(export: DataFrame) -> DataFrame:
    """An order's attributes at each moment at which rows of it landed, from its smallest line id there."""
    rows = clean_export(export).select("order_id", "ingest_time", "order_item_id", *ATTRIBUTES)
    return one_per_key(rows, ["order_id", "ingest_time"], [F.col("order_item_id").asc()])


def order_spans(states: DataFrame) -> DataFrame:
    """States with the time in which they held: ``valid_from`` until before ``valid_to``, NULL for the last.

    A state equal to the one before it starts no new span. Several states of
    one moment may come from different batches; the smallest line id counts.
    """
    landed = Window.partitionBy("order_id").orderBy("ingest_time", "order_item_id")
    first = states.withColumn("earlier", F.lag("ingest_time").over(landed)).where("earlier IS NULL OR earlier < ingest_time")
    in_time = Window.partitionBy("order_id").orderBy("ingest_time")
    own = F.struct(*ATTRIBUTES)
    changed = first.withColumn("previous", F.lag(own).over(in_time)).where(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(own))
    return changed.select("order_id", F.col("ingest_time").alias("valid_from"), F.lead("ingest_time").over(in_time).alias("valid_to"), *ATTRIBUTES)


def add_batches(export: DataFrame, state_root: str, batch_ids_per_commit: int | None = None, max_commits: int | None = None) -> DataFrame:
    """Add the states of all batches that ``state_root`` doesn't hold yet, and return the whole history.

    Each commit adds one range of batch ids, writes only their states and logs
    the ids, so a restart goes on after the last one. A commit reads the export
    anew, so by default a range is a quarter of the ids to add, or 100 if that
    is more: a run reads it a few times, however many batches wait. Spans follow from all states together: a batch that
    comes late corrects the spans around it, and the order of batches doesn't
    matter. ``max_commits`` stops early, as a stop would.
    """
    state = VersionedTables(export.sparkSession, state_root)
    commits = 0
    while max_commits is None or commits < max_commits:
        applied = state.applied_tags()
        pending = export if applied is None else export.join(applied.select(F.col("tag").alias("batch_id")), "batch_id", "left_anti")
        low, high = pending.agg(F.min("batch_id"), F.max("batch_id")).first()
        if low is None:
            break
        batch_ids_per_commit = batch_ids_per_commit or max(100, (high - low) // 4 + 1)
        chunk = pending.where(F.col("batch_id") < low + batch_ids_per_commit)
        state.commit({"states": order_states(chunk)}, chunk.select("batch_id").distinct())
        commits += 1
    states = state.read_all("states")
    return order_spans(order_states(export.limit(0)) if states is None else states)


def orders_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The order dimension as it stood at a moment, to take the place of a star's ``dim_order``."""
    at = F.lit(moment).cast("timestamp_ntz")
    held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return held.select("order_id", *ATTRIBUTES)
