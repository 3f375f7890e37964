"""The findings report: the whole analysis from the fact to its findings, as
one long table of (section, finding, key, value, note) rows.

Every block follows from the same table of sums, which one scan of the fact
fills; what remains works on its few rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.columns import delivery_status, pct, round_half_even
from deliverylens.operators import hypothesis, metrics, ranking, regional
from deliverylens.operators.sums import FactSums, mean, squares

REPORT_SCHEMA = "section string, finding string, key string, value double, note string"


def _rows(df: DataFrame, section: str, values: list[str], key: Column | None = None,
          note: Column | None = None) -> DataFrame:
    """One output row per (input row, value column)."""
    nothing = F.lit(None)
    each = F.array(*[F.struct(F.lit(v).alias("finding"), F.col(v).cast("double").alias("value")) for v in values])
    return df.select(
        F.lit(section).alias("section"), (nothing if key is None else key).cast("string").alias("key"),
        (nothing if note is None else note).cast("string").alias("note"), F.explode(each).alias("_row"),
    ).select("section", "_row.finding", "key", "_row.value", "note")


def findings_report(fact: DataFrame, stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """All findings of ``fact``; ``stage`` can write the sums that they share."""
    sums = FactSums(fact, stage)
    total, by = sums.total(), sums.by
    rate, r2 = pct("late_orders", "total_orders"), round_half_even
    delay = {"late_rate_pct": r2(rate), "avg_delay_days": r2(mean("delay"))}

    states = by("seller_state").where("seller_state is not null")
    worst = ranking.top_k(
        states.select("seller_state", mean("delay").alias("_avg_delay"), r2(mean("delay")).alias("avg_delay"), r2(rate).alias("late_rate_pct")),
        [F.desc("_avg_delay"), F.asc("seller_state")], 5,
    )
    routes = by("shipping_route").where("shipping_route is not null").select("shipping_route", "total_orders", "late_orders", rate.alias("rate"))
    busiest = ranking.top_k(routes.withColumn("late_rate_pct", r2("rate")), [F.desc("late_orders"), F.asc("shipping_route")], 10)
    hotspots = routes.where("total_orders >= 50").agg(
        F.count(F.lit(1)).alias("routes_with_50_rows"), F.count(F.when(F.col("rate") > 25, 1)).alias("routes_over_25_pct_late"),
    )
    sellers = by("seller_id").where("seller_id is not null and total_orders >= 10").select("seller_id", "total_orders", "late_orders")
    risk_counts = metrics.seller_risk_counts(sellers.select(r2(rate).alias("delay_rate_pct")))
    pareto = ranking.seller_pareto_cutoff(ranking.pareto_of_sellers(sellers))
    state_share = ranking.pareto_of_states(states.select("seller_state", "late_orders"))
    dispatch = total.select(mean("hours").alias("avg_dispatch_hours"), pct("late_over_48h", "late_measured").alias("share_late_over_48h_pct"))
    destinations = by("customer_state").where("customer_state is not null").select(
        "customer_state", "total_orders", "late_orders", mean("days_late").alias("avg_days_late"), F.col("bad_reviews").alias("_bad")
    )
    risk = regional.risk_index_of(destinations, "customer_state").where(F.col("risk_rank") <= 5)

    cohorts = by("is_late")
    impact = metrics.impact_of_cohorts(
        cohorts.select(delivery_status("is_late").alias("cohort"), F.col("total_orders").alias("orders"), "bad_reviews")
    )
    of = lambda late, value: F.max(F.when(F.col("is_late") == late, value))
    variance = F.when(F.col("score_n") > 1, squares("score") / (F.col("score_n") - 1))
    samples = cohorts.agg(
        F.coalesce(of(False, F.col("score_n")), F.lit(0)).alias("n_on_time"), F.coalesce(of(True, F.col("score_n")), F.lit(0)).alias("n_late"),
        of(False, mean("score")).alias("mean_on_time"), of(True, mean("score")).alias("mean_late"),
        of(False, variance).alias("_v1"), of(True, variance).alias("_v2"),
    )
    gap = metrics.with_gap(samples.select(F.col("mean_on_time").alias("on_time_avg"), F.col("mean_late").alias("late_avg")))
    one_star = F.array(
        F.struct(F.lit(True).alias("is_bad_review"), F.col("one_star").alias("rows")),
        F.struct(F.lit(False).alias("is_bad_review"), (F.col("total_orders") - F.col("one_star")).alias("rows")),
    )
    contingency = cohorts.select("is_late", F.inline(one_star))
    largest = states.orderBy(F.desc("total_orders"), "seller_state").limit(5).where("delay_n > 0").select(
        "seller_state", F.col("delay_n").alias("n"), mean("delay").alias("mean"), squares("delay").alias("ss")
    )
    tests = [
        ("student_t_test", hypothesis.student_t_of(samples), "t_statistic"),
        ("welch_t_test", hypothesis.welch_t_of(samples), "t_statistic"),
        ("chi_square_test", hypothesis.chi_square_test(contingency), "statistic"),
        ("one_way_anova", hypothesis.anova_of_groups(largest), "f_statistic"),
    ]

    rank = lambda label, column: F.concat(F.lit(label), F.col(column).cast("string"))
    blocks = [
        _rows(metrics.with_severity(total.select(rate.alias("late_rate_pct"))), "kpi", ["late_rate_pct"], note=F.col("severity")),
        _rows(by("order_year").withColumns(delay), "trend", ["total_orders", "late_rate_pct", "avg_delay_days"], key=F.col("order_year")),
        _rows(worst, "regional", ["avg_delay", "late_rate_pct"], key=F.col("seller_state"), note=rank("rank ", "rank")),
        _rows(busiest, "routes", ["late_orders", "late_rate_pct"], key=F.col("shipping_route"), note=rank("rank ", "rank")),
        _rows(risk_counts, "sellers", ["sellers", "high_risk_sellers"]),
        _rows(dispatch, "dispatch", ["avg_dispatch_hours", "share_late_over_48h_pct"]),
        _rows(hotspots, "routes", ["routes_with_50_rows", "routes_over_25_pct_late"]),
        _rows(risk, "regional", ["risk_index", "late_rate_pct"], key=F.col("customer_state"), note=rank("risk rank ", "risk_rank")),
        _rows(gap, "satisfaction", ["on_time_avg", "late_avg", "gap", "gap_pct"]),
        _rows(impact, "satisfaction", ["bad_review_rate_pct", "pct_of_bad_reviews"], key=F.col("cohort"),
              note=F.concat(F.lit("rate ratio "), F.round("rate_ratio", 2).cast("string"))),
        _rows(pareto, "pareto", ["sellers_for_80", "pct_of_sellers"]),
        _rows(state_share, "pareto", ["states_for_80", "pct_of_states"]),
        *[_rows(df, "tests", [stat, "p_value"], key=F.lit(name),
                note=F.when(F.col("reject"), F.lit("reject H0")).otherwise(F.lit("keep H0"))) for name, df, stat in tests],
    ]
    return reduce(DataFrame.unionByName, blocks)
