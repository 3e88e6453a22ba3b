"""Business labels derived from single columns: late flag, discount band, loss."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordergrid.schema import FRAUD_STATUS, LATE_STATUS, SETTLED_STATUSES, STUCK_STATUSES

# Discount bands: (upper bound, inclusive, label); the first match wins and
# everything else, NULL included, falls in the last band.
DISCOUNT_BANDS = [
    (Decimal("0"), "0%"),
    (Decimal("0.10"), "1-10%"),
    (Decimal("0.20"), "11-20%"),
]
TOP_BAND = "21-25%"


def is_late(delivery_status: Column) -> Column:
    """True exactly when the delivery status is 'Late delivery'; NULL gives false."""
    return F.coalesce(delivery_status == F.lit(LATE_STATUS), F.lit(False))


def is_fraud(order_status: Column) -> Column:
    return F.coalesce(order_status == F.lit(FRAUD_STATUS), F.lit(False))


def at_loss(profit: Column) -> Column:
    """Line sold at a loss; NULL profit is not a loss."""
    return F.coalesce(profit < 0, F.lit(False))


def over_promise(real_days: Column, promised_days: Column) -> Column:
    """Shipped in more days than promised; NULL on either side is not over."""
    return F.coalesce(real_days > promised_days, F.lit(False))


def count_true(flag: Column) -> Column:
    return F.count_if(flag)


def discount_band(rate: Column) -> Column:
    """Band of a decimal discount rate: '0%', '1-10%', '11-20%' or '21-25%'.

    The first matching band wins: exactly 0 is '0%', a rate up to 0.10 is
    '1-10%' (negative rates included), up to 0.20 is '11-20%', and anything
    else, NULL and out-of-range rates included, is '21-25%'.
    """
    (zero, zero_label), *upper = DISCOUNT_BANDS
    band = F.when(rate == F.lit(zero), zero_label)
    for bound, label in upper:
        band = band.when(rate <= F.lit(bound), label)
    return band.otherwise(TOP_BAND)


def pipeline_bucket(order_status: Column, settled=SETTLED_STATUSES, stuck=STUCK_STATUSES) -> Column:
    """Settlement bucket of a status from fixed lists: 'Settled', 'Stuck in pipeline' or 'Lost'.

    Jobs read the lists from the ``status_buckets`` table; this form serves
    callers without one. Unknown and NULL statuses are 'Lost'.
    """
    return (
        F.when(order_status.isin(*settled), "Settled")
        .when(order_status.isin(*stuck), "Stuck in pipeline")
        .otherwise("Lost")
    )
