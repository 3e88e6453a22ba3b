"""Keeping one row per key: the latest version of a line, or the first row of a customer.

Both are ``row_number() = 1`` over a window partitioned by the key. Spark
plans that as a partial group limit before the shuffle, so every map task
keeps at most one row per key: a key holding a third of all rows, such as
one product or a line re-sent many times, shrinks to one row per task before
anything moves. Only the columns a caller uses are read and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank_in_key"


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``; ties must be identical rows."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def current_rows(export: DataFrame, key: str = "order_item_id", version: str = "ingest_time") -> DataFrame:
    """The current version of every line: its row with the greatest ingest time.

    Rows equal in key and ingest time are copies, so any of them may stand.
    """
    return one_per_key(export, [key], [F.col(version).desc()])


def first_arrival(df: DataFrame, key: str) -> DataFrame:
    """Each key's first row in arrival order: smallest ingest time, then line id."""
    return one_per_key(df, [key], [F.col("ingest_time").asc(), F.col("order_item_id").asc()])
