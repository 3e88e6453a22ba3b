"""Building small export tables by hand for edge-case tests.

Every value here is made up for the tests; names and e-mail addresses are
placeholders, not real people.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

EXPORT_DDL = (
    "type string, days_for_shipping_real bigint, days_for_shipment_scheduled bigint, benefit_per_order double, "
    "sales_per_customer double, delivery_status string, late_delivery_risk bigint, category_id bigint, "
    "category_name string, customer_city string, customer_country string, customer_email string, "
    "customer_fname string, customer_id bigint, customer_lname string, customer_password string, "
    "customer_segment string, customer_state string, customer_street string, customer_zipcode double, "
    "department_id bigint, department_name string, latitude double, longitude double, market string, "
    "order_city string, order_country string, order_customer_id bigint, order_date string, order_id bigint, "
    "order_item_cardprod_id bigint, order_item_discount double, order_item_discount_rate double, "
    "order_item_id bigint, order_item_product_price double, order_item_profit_ratio double, "
    "order_item_quantity bigint, sales double, order_item_total double, order_profit_per_order double, "
    "order_region string, order_state string, order_status string, order_zipcode double, product_card_id bigint, "
    "product_category_id bigint, product_description string, product_image string, product_name string, "
    "product_price double, product_status bigint, shipping_date string, shipping_mode string, batch_id bigint, "
    "ingest_time timestamp_ntz"
)

_BASE_TIME = datetime.datetime(2016, 3, 1, 12, 0, 0)


def default_row(i: int) -> dict:
    return {
        "type": "DEBIT",
        "days_for_shipping_real": 3,
        "days_for_shipment_scheduled": 4,
        "benefit_per_order": 10.0,
        "sales_per_customer": 90.0,
        "delivery_status": "Advance shipping",
        "late_delivery_risk": 0,
        "category_id": 1,
        "category_name": "Tea ",
        "customer_city": "Springfield",
        "customer_country": "EE. UU.",
        "customer_email": "XXXXXXXXX",
        "customer_fname": "Alex",
        "customer_id": 100 + i,
        "customer_lname": "Doe",
        "customer_password": "XXXXXXXXX",
        "customer_segment": "Consumer",
        "customer_state": "IL",
        "customer_street": "1 Main St",
        "customer_zipcode": 725.0,
        "department_id": 2,
        "department_name": "Fitness",
        "latitude": 18.25,
        "longitude": -66.04,
        "market": "USCA",
        "order_city": "Springfield",
        "order_country": "Estados Unidos",
        "order_customer_id": 100 + i,
        "order_date": "1/31/2016 22:56",
        "order_id": 1000 + i,
        "order_item_cardprod_id": 7,
        "order_item_discount": 10.0,
        "order_item_discount_rate": 0.1,
        "order_item_id": i,
        "order_item_product_price": 100.0,
        "order_item_profit_ratio": 0.1,
        "order_item_quantity": 1,
        "sales": 100.0,
        "order_item_total": 90.0,
        "order_profit_per_order": 9.0,
        "order_region": "US Center",
        "order_state": "IL",
        "order_status": "COMPLETE",
        "order_zipcode": None,
        "product_card_id": 7,
        "product_category_id": 1,
        "product_description": None,
        "product_image": "http://img/7",
        "product_name": "Kettle",
        "product_price": 100.0,
        "product_status": 0,
        "shipping_date": "2/4/2016 22:56",
        "shipping_mode": "Standard Class",
        "batch_id": 1,
        "ingest_time": _BASE_TIME + datetime.timedelta(minutes=i),
    }


def export_frame(spark: SparkSession, overrides: list[dict]) -> DataFrame:
    """One export row per dict: defaults for line ``i`` (1-based) with the dict's values on top."""
    names = [part.strip().split(" ")[0] for part in EXPORT_DDL.split(",")]
    rows = []
    for i, extra in enumerate(overrides, start=1):
        row = default_row(extra.get("order_item_id", i))
        row.update(extra)
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, EXPORT_DDL)
