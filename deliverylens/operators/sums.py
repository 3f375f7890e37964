"""Sums of the fact from which many findings follow, gathered in one scan.

Counts, sums and sums of squares add up, so rates, means and variances need no
second look at the rows.  ``FactSums`` groups the fact by each of its keys at
once (grouping sets); a level has one row for each value of its key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import count_if
from deliverylens.operators.metrics import dispatch_hours

KEYS = ["order_year", "seller_state", "customer_state", "shipping_route", "seller_id", "is_late"]


def mean(name: str) -> Column:
    """Mean of a summed column over its non-null values."""
    return F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_n"))


def squares(name: str) -> Column:
    """Sum of squared distances from the mean; null without values."""
    return F.when(F.col(f"{name}_n") > 0, F.greatest(F.lit(0.0), F.col(f"{name}_sq") - F.col(f"{name}_sum").cast("double") * mean(name)))


class FactSums:
    """The sums at every level; ``stage`` writes them once, as all findings read them."""

    def __init__(self, fact: DataFrame, stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df):
        late, score, delay = F.col("is_late"), F.col("review_score"), F.col("delivery_delay")
        # The late flag is a key and a summand, so it is needed twice.
        rows = fact.withColumns({"order_year": F.year("order_purchase_timestamp"), "_late": late, "_hours": dispatch_hours()})
        late, hours = F.col("_late"), F.col("_hours")
        summed = {"delay": delay, "days_late": F.when(late, delay), "score": score, "km": F.col("haversine_distance_km"), "hours": hours}
        sums = [F.count(F.lit(1)).alias("total_orders"), count_if(late).alias("late_orders")]
        for name, value in summed.items():
            sums += [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_n")]
        sums += [F.sum(v.cast("double") * v).alias(f"{name}_sq") for name, v in (("delay", delay), ("score", score))]
        sums += [
            count_if(score <= 2).alias("bad_reviews"), count_if(score == 1).alias("one_star"),
            count_if(late & hours.isNotNull()).alias("late_measured"), count_if(late & (hours > 48)).alias("late_over_48h"),
        ]
        levels = [[], *[[F.col(k)] for k in KEYS]]
        self.table = stage(rows.groupingSets(levels, *KEYS).agg(F.grouping_id().alias("_level"), *sums), "fact_sums")

    def total(self) -> DataFrame:
        """One row over all of the fact."""
        return self.table.where(F.col("_level") == 2 ** len(KEYS) - 1)

    def by(self, key: str) -> DataFrame:
        """One row for each value of ``key``, null included."""
        own = 2 ** (len(KEYS) - 1 - KEYS.index(key))
        return self.table.where(F.col("_level") == 2 ** len(KEYS) - 1 - own)
