"""Modelling the cleaned export as a star: one fact at line grain, six dimensions.

Every table is a lazy DataFrame over one cleaned line table. The category and
department dimensions keep every distinct (id, name) pair as stored; customer,
product and order take each key's first row in arrival order; the date
dimension holds the days actually seen as order or shipping dates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrid.functions.exact import to_decimal
from ordergrid.operators.clean import clean_export
from ordergrid.operators.dedup import current_rows, first_arrival
from ordergrid.schema import FACT_COLUMNS, STAR_TABLES


def fact_order_items(clean: DataFrame) -> DataFrame:
    """One row per cleaned line, 24 typed columns under the fact's names; no filter, no dedup."""
    sources = {
        "order_date_key": F.col("order_date_key"),
        "shipping_date_key": F.col("shipping_date_key"),
    }
    cols = []
    for name, export_name, dtype in FACT_COLUMNS:
        src = sources.get(name, F.col(export_name) if export_name else None)
        if dtype.startswith("decimal"):
            precision, scale = (int(x) for x in dtype[8:-1].split(","))
            cols.append(to_decimal(src, precision, scale).alias(name))
        else:
            cols.append(src.try_cast(dtype).alias(name))
    return clean.select(*cols)


def dim_category(clean: DataFrame) -> DataFrame:
    """Every distinct (category_id, category_name) pair, names exactly as stored."""
    return clean.select("category_id", "category_name").distinct()


def dim_department(clean: DataFrame) -> DataFrame:
    return clean.select("department_id", "department_name").distinct()


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per customer from its first line; no personal columns."""
    first = first_arrival(
        clean.select(
            "customer_id", "ingest_time", "order_item_id", "customer_segment", "customer_city",
            "customer_state", "customer_country", "customer_zipcode",
        ),
        "customer_id",
    )
    return first.select(
        "customer_id", "customer_segment", "customer_city", "customer_state", "customer_country",
        F.col("customer_zipcode").cast("int").alias("customer_zipcode"),
    )


def dim_product(clean: DataFrame) -> DataFrame:
    first = first_arrival(
        clean.select(
            "product_card_id", "ingest_time", "order_item_id", "product_name", "product_price",
            "product_status", "category_id",
        ),
        "product_card_id",
    )
    return first.select(
        "product_card_id",
        "product_name",
        to_decimal(F.col("product_price"), 12, 2).alias("product_price"),
        F.col("product_status").try_cast("smallint").alias("product_status"),
        "category_id",
    )


def dim_order(clean: DataFrame) -> DataFrame:
    """One row per order from its first line, so a later re-sent status does not replace it."""
    first = first_arrival(
        clean.select(
            "order_id", "ingest_time", "order_item_id", "order_city", "order_state", "order_country",
            "order_region", "market", "order_status", "order_date", "order_date_key",
        ),
        "order_id",
    )
    return first.select(
        "order_id", "order_city", "order_state", "order_country", "order_region", "market",
        "order_status", "order_date", "order_date_key",
    )


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Calendar columns of a ``full_date`` column, in the date dimension's layout."""
    d = F.col("full_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Every day seen as a parsed order or shipping date, with its calendar columns."""
    days = (
        clean.select(F.explode(F.array(F.to_date("order_date"), F.to_date("shipping_date"))).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    return calendar_attributes(days)


_BUILDERS = {
    "dim_date": dim_date,
    "dim_category": dim_category,
    "dim_department": dim_department,
    "dim_customer": dim_customer,
    "dim_product": dim_product,
    "dim_order": dim_order,
    "fact_order_items": fact_order_items,
}


class Star:
    """The seven star tables, each built on first use.

    Built from one cleaned line table (``clean``), or over tables already
    stored (``tables``), such as the loaded warehouse, so reports can run on
    the stored star without rebuilding it from the export.
    """

    def __init__(self, clean: DataFrame | None = None, tables: Mapping[str, DataFrame] | None = None):
        if clean is None and not tables:
            raise ValueError("a star needs a cleaned line table or stored tables")
        self.clean = clean
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> "Star":
        missing = [t for t in STAR_TABLES if t not in tables]
        if missing:
            raise ValueError(f"missing star tables: {missing}")
        return cls(tables=tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.clean is None:
                raise KeyError(name)
            self._tables[name] = _BUILDERS[name](self.clean)
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    def replace(self, name: str, df: DataFrame) -> "Star":
        """A star with one table swapped, e.g. to check a table before it is loaded."""
        out = Star(self.clean, self._tables)
        out._tables[name] = df
        return out

    fact_order_items = property(lambda self: self.table("fact_order_items"))
    fact = property(lambda self: self.table("fact_order_items"))
    dim_date = property(lambda self: self.table("dim_date"))
    dim_category = property(lambda self: self.table("dim_category"))
    dim_department = property(lambda self: self.table("dim_department"))
    dim_customer = property(lambda self: self.table("dim_customer"))
    dim_product = property(lambda self: self.table("dim_product"))
    dim_order = property(lambda self: self.table("dim_order"))


def export_star(export: DataFrame, extra_drops=()) -> Star:
    """Star over every export row, repeats included: the fact has one row per input row."""
    return Star(clean_export(export, extra_drops))


def current_star(export: DataFrame) -> Star:
    """Star over the current version of each line (its row with the greatest ingest time)."""
    return Star(clean_export(current_rows(export)))
