"""Why deliveries are late: drivers, stages, handover breaches and short promises.

All functions take the standard fact, one row per delivered order item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import MICROS_PER_DAY, count_if, pct, quarter_label_dashed
from deliverylens.operators.metrics import dispatch_hours

MICROS_PER_HOUR = MICROS_PER_DAY // 24
DASHBOARD_KEYS = ["order_year", "order_quarter", "seller_state", "customer_state", "product_category_name"]


def _hours(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(float(MICROS_PER_HOUR))


def eta_underestimate_by_region(fact: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Days by which the promise fell short, per destination region."""
    # Summed per state first, so the regions join a handful of rows.
    late = F.col("is_late")
    states = fact.groupBy(F.col("customer_state").alias("state")).agg(
        F.count("*").alias("n"), count_if(late).alias("n_late"),
        F.sum(F.when(late, F.col("delivery_delay"))).alias("late_days"),
        F.sum("delivery_delay").alias("days"), F.count("delivery_delay").alias("n_days"),
    )
    return states.join(state_regions, "state").groupBy("region").agg(
        F.sum("n").alias("total_orders"), F.sum("n_late").alias("late_orders"),
        F.try_divide(F.sum("late_days"), F.sum("n_late")).cast("double").alias("avg_days_late"),
        F.try_divide(F.sum("days"), F.sum("n_days")).cast("double").alias("avg_delay"),
    )


def late_delivery_drivers(fact: DataFrame) -> DataFrame:
    """How strongly each trait raises the odds of a late delivery, the others held equal.

    Weights of an unpenalised logistic model over standardised traits.
    """
    traits = {
        "distance_km": F.col("haversine_distance_km"),
        "weight_g": F.col("product_weight_g"),
        "dispatch_hours": dispatch_hours(),
        "promised_days": F.col("estimated_delivery_days"),
        "holiday": F.month("order_purchase_timestamp").isin(11, 12),
    }
    rows = fact.select(F.col("is_late").cast("double").alias("label"), *[c.cast("double").alias(t) for t, c in traits.items()]).dropna()
    figures = rows.agg(
        F.count("*").alias("n"), *[F.avg(t).alias(f"{t}_mean") for t in traits], *[F.stddev_samp(t).alias(f"{t}_sd") for t in traits]
    ).first()
    weights = dict.fromkeys(traits, 0.0)
    varying = [t for t in traits if figures[f"{t}_sd"]]
    if varying:
        scaled = rows.select("label", *[((F.col(t) - figures[f"{t}_mean"]) / figures[f"{t}_sd"]).alias(t) for t in varying])
        vectors = VectorAssembler(inputCols=varying, outputCol="features").transform(scaled)
        model = LogisticRegression(maxIter=200, tol=1e-12, regParam=0.0, standardization=False).fit(vectors)
        weights |= dict(zip(varying, model.coefficients.toArray().tolist()))
    table = [(t, figures["n"], figures[f"{t}_mean"], figures[f"{t}_sd"], weights[t]) for t in traits]
    return fact.sparkSession.createDataFrame(
        table, "trait string, rows_used bigint, trait_mean double, trait_stddev double, weight double"
    ).withColumn("odds_ratio", F.exp("weight"))


def dashboard_figures(fact: DataFrame) -> DataFrame:
    """The dashboard's figures for every selection of its five filters; an unset filter is null."""
    late, score = F.col("is_late"), F.col("review_score")
    keyed = fact.withColumns({
        "order_year": F.year("order_purchase_timestamp"), "order_quarter": quarter_label_dashed("order_purchase_timestamp"),
        "_dispatch": dispatch_hours(),
    })
    # Sums per combination first: the 32 groupings then work on few rows.
    sums = {
        "n": F.count("*"), "n_late": count_if(late), "days": F.sum("delivery_delay"), "n_days": F.count("delivery_delay"),
        "hours": F.sum("_dispatch"), "n_hours": F.count("_dispatch"),
        "late_score": F.sum(F.when(late, score)), "n_late_score": F.count(F.when(late, score)),
        "good_score": F.sum(F.when(~late, score)), "n_good_score": F.count(F.when(~late, score)),
    }
    cells = keyed.groupBy(*DASHBOARD_KEYS).agg(*[c.alias(name) for name, c in sums.items()])
    cube = cells.cube(*DASHBOARD_KEYS).agg(*[F.sum(name).alias(name) for name in sums], *[F.grouping(k).alias(f"_{k}") for k in DASHBOARD_KEYS])
    selected = reduce(lambda a, b: a & b, [(F.col(f"_{k}") == 1) | F.col(k).isNotNull() for k in DASHBOARD_KEYS])
    mean = lambda total, n: F.try_divide(F.col(total).cast("double"), F.col(n))
    return cube.where(selected & (F.col("n") > 0)).select(
        *DASHBOARD_KEYS, F.col("n").alias("total_orders"), F.col("n_late").alias("late_orders"),
        pct("n_late", "n").alias("late_rate_pct"), mean("days", "n_days").alias("avg_delay_days"),
        mean("hours", "n_hours").alias("avg_dispatch_hours"),
        (mean("good_score", "n_good_score") - mean("late_score", "n_late_score")).alias("satisfaction_gap"),
    )


def dispatch_sla_impact(fact: DataFrame, sla_hours: float = 48.0) -> DataFrame:
    """Late deliveries of sellers that breach the handover limit, and those a kept limit would have avoided."""
    over = F.greatest(F.col("_dispatch") - sla_hours, F.lit(0.0)) * MICROS_PER_HOUR
    travelled = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")) - F.round(over)
    still_late = F.floor(travelled / MICROS_PER_DAY) - F.col("estimated_delivery_days") > 0
    sellers = fact.where("seller_id is not null").withColumn("_dispatch", dispatch_hours()).groupBy("seller_id").agg(
        F.avg("_dispatch").alias("mean_hours"), F.count("*").alias("n"), count_if(F.col("is_late")).alias("n_late"),
        count_if(F.when(F.col("_dispatch") > sla_hours, still_late).otherwise(F.col("is_late"))).alias("if_kept"),
    )
    group = F.when(F.col("mean_hours") > sla_hours, "breach").when(F.col("mean_hours").isNull(), "unmeasured").otherwise("keep")
    groups = sellers.groupBy(group.alias("seller_group")).agg(
        F.count("*").alias("sellers"), F.sum("n").alias("total_orders"), F.sum("n_late").alias("late_orders"),
        F.sum("if_kept").alias("late_orders_if_kept"),
    )
    everyone = groups.agg(F.sum("late_orders").alias("_all_late"))
    return groups.crossJoin(F.broadcast(everyone)).select(
        "seller_group", "sellers", "total_orders", "late_orders", pct("late_orders", "_all_late").alias("share_of_late_pct"),
        "late_orders_if_kept", pct(F.col("late_orders") - F.col("late_orders_if_kept"), "late_orders").alias("avoided_pct"),
    )


def lateness_breakdown(fact: DataFrame) -> DataFrame:
    """Which part of a delivery makes late ones late: approval, dispatch, transit or the promise."""
    parts = {
        "approval": _hours("order_purchase_timestamp", "order_approved_at"),
        "dispatch": _hours("order_approved_at", "order_delivered_carrier_date"),
        "transit": _hours("order_delivered_carrier_date", "order_delivered_customer_date"),
        "promise": -_hours("order_purchase_timestamp", "order_estimated_delivery_date"),
    }
    late = F.col("is_late")
    means = fact.where("order_approved_at is not null and order_delivered_carrier_date is not null").agg(
        *[F.avg(F.when(late, c)).alias(f"{p}_late") for p, c in parts.items()],
        *[F.avg(F.when(~late, c)).alias(f"{p}_on_time") for p, c in parts.items()],
    )
    excess = reduce(lambda a, b: a + b, [F.col(f"{p}_late") - F.col(f"{p}_on_time") for p in parts])
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), F.col(f"{p}_late").alias("late_hours"), F.col(f"{p}_on_time").alias("on_time_hours")) for p in parts
    ]))
    return means.select(excess.alias("_all"), rows.alias("r")).select("r.*", "_all").withColumn(
        "excess_hours", F.col("late_hours") - F.col("on_time_hours")
    ).select("part", "late_hours", "on_time_hours", "excess_hours", pct("excess_hours", "_all").alias("share_pct"))
