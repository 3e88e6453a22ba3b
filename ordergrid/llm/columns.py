"""Adding columns that a Python function computes from one text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start:int,end:int>>": pa.list_(SPAN),
}


def add_columns(
    df: DataFrame, column: str, fields: dict[str, str], compute: Callable[[list[bytes]], list], megabytes: float = 4
) -> DataFrame:
    """``df`` with ``fields`` (name to SQL type) added, computed in place without a shuffle.

    ``compute`` gets the UTF-8 texts of consecutive rows, about ``megabytes`` of
    them at a time (a longer text comes alone), and returns one sequence per
    field. Null is passed as an empty text. A column of ``df`` that has the name
    of a new field is replaced.
    """
    df = df.drop(*[c for c in df.columns if c.lower() in {f.lower() for f in fields} and c != column])
    kept = [c for c in df.columns if c not in fields]
    added = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    schema = StructType([f for f in df.schema.fields if f.name in kept] + added.fields)
    types = [ARROW_TYPES[kind] for kind in fields.values()]
    source = df.withColumn("__text", F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).cast("binary")) if column in fields else df

    def extend(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        texts = [t or b"" for t in table["__text" if column in fields else column].cast(pa.binary()).to_pylist()]
        new = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(compute(texts), types, strict=True)]
        table = table.select(kept)
        for name, values in zip(fields, new, strict=True):
            table = table.append_column(name, values)
        return table

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size, limit = [], 0, megabytes * 1e6
        for batch in batches:
            step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                if pending and size + part.nbytes > limit:
                    yield from extend(pending).to_batches()
                    pending, size = [], 0
                pending.append(part)
                size += part.nbytes
        if pending:
            yield from extend(pending).to_batches()

    return source.mapInArrow(run, schema)
