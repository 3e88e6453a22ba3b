"""Structured Streaming over the arriving export, exactly once and restartable.

Rows arrive as Parquet files in a landing folder. Every micro-batch goes
through ``foreachBatch`` to an ``EpochCommitter``:

- the batch's rows are appended to a log partitioned by epoch and attempt
  (``log/epoch=N/attempt=T``); an attempt counts only once it is in the
  commit log, so a replayed epoch after a restart is skipped, a stopped one is
  redone in a new attempt folder, and nothing is counted twice or overwritten;
- views that depend on the *current* version of a line or order are kept by
  signed changes: the touched keys' earlier rows are looked up in the log, and
  where a newer version arrived the old one is retracted (-1) and the new one
  added (+1) into a small grouped table (months, payment type and day);
- the current line table is read from the log as each line's newest row.

Writes per micro-batch grow with the batch, not with the table; only the small
grouped tables are rewritten. Rows arriving months late update their month
like any other; an older version arriving after a newer one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrid.functions.dates import parse_export_timestamp
from ordergrid.functions.exact import ratio, to_decimal
from ordergrid.functions.labels import is_fraud, is_late
from ordergrid.operators.dedup import current_rows, one_per_key
from ordergrid.sources.versioned import VersionedTables, new_token

LINE_COLUMNS = ["order_item_id", "order_id", "order_status", "delivery_status", "late_delivery_risk", "sales", "ingest_time"]
LOG_COLUMNS = LINE_COLUMNS + ["type", "order_date"]


def export_stream(
    spark: SparkSession,
    landing_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """A stream of export rows from Parquet files landing in ``landing_dir``.

    ``recursive`` also picks up files in sub-folders (one per delivery), without
    turning folder names into columns.
    """
    sample = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", recursive).parquet(landing_dir)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _await(writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


class StreamState:
    """Epoch-partitioned row log plus small versioned tables, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = VersionedTables(spark, f"{self.root}/state")

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def committed_log(self) -> DataFrame | None:
        """Rows of every committed epoch attempt; folders of unfinished attempts are ignored."""
        applied = self.tables.applied_tags()
        if applied is None:
            return None
        log = self.spark.read.parquet(self.log_path)
        # One row per committed micro-batch; the pruning keeps only committed folders.
        done = applied.select(F.col("tag").alias("epoch"), F.col("token").alias("attempt"))
        return log.join(F.broadcast(done), ["epoch", "attempt"], "left_semi").drop("epoch", "attempt")

    def append(self, rows: DataFrame, epoch: int, token: str) -> None:
        """Write one attempt of an epoch under its own folder; retries never overwrite."""
        rows.write.mode("errorifexists").parquet(f"{self.log_path}/epoch={epoch}/attempt={token}")


class EpochCommitter:
    """``foreachBatch`` handler: append the batch to the log, update views, commit once per epoch."""

    def __init__(self, state: StreamState, update: Callable[[DataFrame, DataFrame | None, VersionedTables], dict[str, DataFrame]] | None = None):
        self.state = state
        self.update = update

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        applied = self.state.tables.applied_tags()
        if applied is not None and applied.where(F.col("tag") == epoch_id).limit(1).count() > 0:
            return
        rows = batch.select(*LOG_COLUMNS).persist()
        try:
            earlier = self.state.committed_log()
            tables = self.update(rows, earlier, self.state.tables) if self.update else {}
            token = new_token()
            self.state.append(rows, epoch_id, token)
            tags = batch.sparkSession.range(1).select(F.lit(epoch_id).cast("bigint").alias("tag"))
            self.state.tables.commit(tables, tags, token)
        finally:
            rows.unpersist()


class TableCommitter:
    """``foreachBatch`` handler for grouped streams: replace the touched groups, commit once per epoch."""

    def __init__(self, tables: VersionedTables, update: Callable[[DataFrame, VersionedTables], dict[str, DataFrame]]):
        self.tables = tables
        self.update = update

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        applied = self.tables.applied_tags()
        if applied is not None and applied.where(F.col("tag") == epoch_id).limit(1).count() > 0:
            return
        tags = batch.sparkSession.range(1).select(F.lit(epoch_id).cast("bigint").alias("tag"))
        self.tables.commit(self.update(batch, self.tables), tags)


def signed_changes(incoming: DataFrame, earlier: DataFrame | None, key: str) -> DataFrame:
    """-1 for each replaced current version and +1 for each new one, for the keys in ``incoming``.

    ``earlier`` holds the rows of committed epochs. Only the touched keys'
    earlier rows are read; a key whose newest version did not change emits
    nothing.
    """
    newest = one_per_key(incoming, [key], [F.col("ingest_time").desc()])
    if earlier is None:
        return newest.withColumn("change", F.lit(1))
    touched = newest.select(key)
    old = current_rows(earlier.select(*incoming.columns).join(touched, key, "left_semi"), key=key)
    stamps = old.select(key, F.col("ingest_time").alias("__old_time"))
    cand = newest.join(stamps, key, "left")
    added = cand.where(F.col("__old_time").isNull() | (F.col("ingest_time") > F.col("__old_time"))).drop("__old_time")
    retracted = old.join(added.select(key), key, "left_semi")
    return added.withColumn("change", F.lit(1)).unionByName(retracted.withColumn("change", F.lit(-1)))


def add_signed(view: DataFrame | None, changes: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, object]]) -> DataFrame:
    """Add signed change records into a grouped count table; groups that reach zero disappear."""
    delta = changes.select(*keys, *[(F.col("change") * expr).cast("bigint").alias(name) for name, expr in measures])
    if view is not None:
        delta = delta.unionByName(view.select(*keys, *[name for name, _ in measures]))
    summed = delta.groupBy(*keys).agg(*[F.sum(name).cast("bigint").alias(name) for name, _ in measures])
    return summed.where(F.col(measures[0][0]) != 0)


# Current line per order item


def run_lines(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep every arriving row in the log; returns the current line table."""
    state = StreamState(spark, root)
    _await(stream.writeStream.foreachBatch(EpochCommitter(state)), f"{state.root}/checkpoint")
    return current_lines(state)


def current_lines(state: StreamState) -> DataFrame:
    """Newest version per line among the committed rows."""
    lines = current_rows(state.committed_log().select(*LINE_COLUMNS))
    return lines.select(*[to_decimal(F.col(c), 12, 2).alias(c) if c == "sales" else F.col(c) for c in LINE_COLUMNS])


def _month_update(rows: DataFrame, earlier: DataFrame | None, tables: VersionedTables) -> dict[str, DataFrame]:
    changes = signed_changes(rows, earlier, "order_item_id")
    ordered = parse_export_timestamp(F.col("order_date"))
    dated = changes.withColumn("year", F.year(ordered)).withColumn("month", F.month(ordered))
    months = add_signed(
        tables.read("months"),
        dated,
        ["year", "month"],
        [("lines", F.lit(1)), ("late_lines", is_late(F.col("delivery_status")).cast("int"))],
    )
    return {"months": months}


def run_monthly_late_rate(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Late rate per order month over current lines, corrected as lines are re-sent."""
    state = StreamState(spark, root)
    _await(stream.writeStream.foreachBatch(EpochCommitter(state, _month_update)), f"{state.root}/checkpoint")
    months = state.tables.read("months").where(F.col("year").isNotNull())
    return months.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "lines",
        "late_lines",
        ratio(F.col("late_lines"), F.col("lines")).alias("late_rate"),
    )


# Current status per order


def _fraud_update(rows: DataFrame, earlier: DataFrame | None, tables: VersionedTables) -> dict[str, DataFrame]:
    changes = signed_changes(rows.select("order_id", "ingest_time", "type", "order_date", "order_status"), earlier, "order_id")
    dated = changes.withColumn("payment_type", F.col("type")).withColumn(
        "order_day", F.to_date(parse_export_timestamp(F.col("order_date")))
    )
    days = add_signed(
        tables.read("days"),
        dated,
        ["payment_type", "order_day"],
        [("orders", F.lit(1)), ("fraud_orders", is_fraud(F.col("order_status")).cast("int"))],
    )
    return {"days": days}


def run_fraud_watch(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Orders and suspected-fraud orders per payment type and order day, by each order's newest row."""
    state = StreamState(spark, root)
    _await(stream.writeStream.foreachBatch(EpochCommitter(state, _fraud_update)), f"{state.root}/checkpoint")
    return state.tables.read("days").select("payment_type", "order_day", "orders", "fraud_orders")


# Arrivals per ingest day


def arrival_counts(stream: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Streaming counts per ingest day: all rows, rows about orders placed over ``late_after_days`` earlier, unparsable dates."""
    ordered = parse_export_timestamp(F.col("order_date"))
    late = F.coalesce(F.col("ingest_time") > ordered + F.make_dt_interval(F.lit(late_after_days)), F.lit(False))
    return stream.groupBy(F.to_date("ingest_time").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(ordered.isNull()).alias("unparsable_rows"),
    )


def _replace_days(batch: DataFrame, state: VersionedTables) -> dict[str, DataFrame]:
    """The batch holds the full updated counts of the days it touched; other days keep theirs."""
    stored = state.read("days")
    if stored is None:
        return {"days": batch}
    kept = stored.join(batch.select("ingest_day"), "ingest_day", "left_anti")
    return {"days": kept.unionByName(batch)}


def run_arrival_monitor(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    root = root.rstrip("/")
    state = VersionedTables(spark, f"{root}/state")
    counts = arrival_counts(stream)
    writer = counts.writeStream.outputMode("update").foreachBatch(TableCommitter(state, _replace_days))
    _await(writer, f"{root}/checkpoint")
    return state.read("days").select("ingest_day", "rows", "late_rows", "unparsable_rows")
