"""How the export arrives: repeated deliveries, manifest reconciliation and the
batch-by-batch merge into a current line table that resumes after a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.functions.dates import parse_export_timestamp
from ordergrid.functions.exact import to_decimal
from ordergrid.operators.dedup import current_rows
from ordergrid.sources.versioned import VersionedTables

LINE_COLUMNS = ["order_item_id", "order_id", "customer_id", "product_card_id", "order_status", "sales", "batch_id", "ingest_time"]


def exact_repeat_report(export: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per batch: rows, exact repeats, re-sent lines and orders, and rows landing late.

    Whole rows are collapsed first (copies combine before the shuffle). Rows
    with the same line id and ingest time are told apart by a 64-bit hash of
    all other columns, so that only narrow rows move. A
    distinct row is re-sent when its line already arrived with an earlier
    ingest time anywhere in the export, and late when it landed more than
    ``late_after_days`` days after its parsed shipping date.
    """
    own = ["batch_id", "order_id", "order_item_id", "ingest_time", "shipping_date"]
    # a hash skips NULL, so each column is followed by whether it is NULL
    others = [part for c in export.columns if c not in own for part in (F.col(c), F.isnull(c))]
    narrow = export.select(*own, F.xxhash64(F.lit(0), *others).alias("__others"))
    distinct_rows = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("__copies"))
    first_seen = export.groupBy("order_item_id").agg(F.min("ingest_time").alias("__first_seen"))
    shipped = parse_export_timestamp(F.col("shipping_date"))
    flagged = distinct_rows.join(first_seen, "order_item_id").select(
        "batch_id",
        "order_id",
        "__copies",
        (F.col("ingest_time") > F.col("__first_seen")).alias("resent"),
        F.coalesce(F.col("ingest_time") > shipped + F.make_dt_interval(F.lit(late_after_days)), F.lit(False)).alias("late"),
    )
    return flagged.groupBy("batch_id").agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.count_if("resent").alias("resent_rows"),
        F.count_distinct(F.when(F.col("resent"), F.col("order_id"))).alias("resent_orders"),
        F.count_if("late").alias("late_rows"),
    )


def batch_manifest_reconciliation(export: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines received per batch against the lines its manifest declares."""
    declared = manifest.select("batch_id", "file_name", "declared_rows", F.lit(True).alias("__in_manifest")).distinct()
    received = export.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received_rows"))
    both = declared.join(received, "batch_id", "full_outer")
    received_rows = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("__in_manifest").isNull(), "no_manifest")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(received_rows == F.col("declared_rows"), "match")
        .otherwise("mismatch")
    )
    return both.select(
        "batch_id",
        "file_name",
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        received_rows.alias("received_rows"),
        (received_rows - F.col("declared_rows")).cast("bigint").alias("difference"),
        status.alias("status"),
    )


def _line_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*[to_decimal(F.col(c), 12, 2).alias(c) if c == "sales" else F.col(c) for c in LINE_COLUMNS])


def upsert_batches(
    export: DataFrame,
    state_root: str,
    batch_ids_per_commit: int | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Merge export batches, ascending by id, into the current line table under ``state_root``.

    Each commit takes the pending batches in the next range of
    ``batch_ids_per_commit`` ids (all pending batches when None), merges their
    rows with the stored lines (newest ingest time wins, copies collapse) and
    commits the new table together with the ids it applied. Batches already
    in the log are skipped, so a rerun or a restart after a stop applies each
    batch once; ``max_commits`` stops early, as a stop would. Returns the
    stored table with ``versions``, the distinct ingest times seen per line.
    """
    spark = export.sparkSession
    state = VersionedTables(spark, state_root)
    commits = 0
    while max_commits is None or commits < max_commits:
        applied = state.applied_tags()
        pending = export if applied is None else export.join(applied.select(F.col("tag").alias("batch_id")), "batch_id", "left_anti")
        low = pending.agg(F.min("batch_id")).first()[0]
        if low is None:
            break
        chunk = pending if batch_ids_per_commit is None else pending.where(F.col("batch_id") < low + batch_ids_per_commit)
        lines, seen = state.read("lines"), state.read("seen")
        new_lines = _line_rows(chunk) if lines is None else lines.unionByName(_line_rows(chunk))
        new_seen = chunk.select("order_item_id", "ingest_time")
        if seen is not None:
            new_seen = seen.unionByName(new_seen)
        state.commit(
            {"lines": current_rows(new_lines), "seen": new_seen.distinct()},
            chunk.select("batch_id").distinct(),
        )
        commits += 1
    return current_table(state)


def current_table(state: VersionedTables) -> DataFrame:
    lines, seen = state.read("lines"), state.read("seen")
    if lines is None:
        raise ValueError(f"no committed batches under {state.root}")
    versions = seen.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("versions"))
    return lines.join(versions, "order_item_id").select(*LINE_COLUMNS, "versions")
