"""Hypothesis tests and correlation measures as Spark jobs.

Each test is one aggregation over the fact into per-sample summaries
(count, mean, sample variance, or cell counts), followed by a formula on a
single row.  Values are never collected.  p-values come from
``functions.distributions``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from deliverylens.functions.distributions import chi2_upper_p, f_upper_p, t_two_sided_p
from deliverylens.operators.joins import keep_top_groups


def _score_samples(fact: DataFrame) -> DataFrame:
    """n, mean and sample variance of review scores, on-time versus late."""
    s, late = F.col("review_score"), F.col("is_late")
    return fact.agg(
        F.count(F.when(~late, s)).alias("n_on_time"),
        F.count(F.when(late, s)).alias("n_late"),
        F.avg(F.when(~late, s)).alias("mean_on_time"),
        F.avg(F.when(late, s)).alias("mean_late"),
        F.var_samp(F.when(~late, s)).alias("_v1"),
        F.var_samp(F.when(late, s)).alias("_v2"),
    )


def _reject(p: Column, alpha: float) -> Column:
    return F.coalesce(p < alpha, F.lit(False))


def student_t_test(fact: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Pooled-variance two-sample t-test of review scores, on time versus late."""
    return student_t_of(_score_samples(fact), alpha)


def student_t_of(s: DataFrame, alpha: float = 0.001) -> DataFrame:
    """The test from one row with n, mean and variance of both samples."""
    n1, n2 = F.col("n_on_time"), F.col("n_late")
    df = (n1 + n2 - 2).cast("double")
    sp2 = ((n1 - 1) * F.col("_v1") + (n2 - 1) * F.col("_v2")) / df
    valid = (n1 >= 2) & (n2 >= 2) & (sp2 > 0)
    t = F.when(valid, (F.col("mean_on_time") - F.col("mean_late")) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    out = s.select(
        "n_on_time", "n_late", "mean_on_time", "mean_late",
        t.alias("t_statistic"), F.when(n1 + n2 >= 2, df).alias("df"),
    )
    p = t_two_sided_p(F.col("t_statistic"), F.col("df"))
    out = out.withColumn("p_value", F.when(F.col("t_statistic").isNotNull(), p))
    return out.withColumn("reject", _reject(F.col("p_value"), alpha))


def welch_t_test(fact: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's unequal-variance t-test of review scores, on time versus late."""
    return welch_t_of(_score_samples(fact), alpha)


def welch_t_of(s: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The test from one row with n, mean and variance of both samples."""
    n1, n2 = F.col("n_on_time"), F.col("n_late")
    u1, u2 = F.col("_v1") / n1, F.col("_v2") / n2
    valid = (n1 >= 2) & (n2 >= 2) & ((u1 + u2) > 0)
    t = F.when(valid, (F.col("mean_on_time") - F.col("mean_late")) / F.sqrt(u1 + u2))
    dof = F.when(valid, F.try_divide(F.pow(u1 + u2, 2), F.pow(u1, 2) / (n1 - 1) + F.pow(u2, 2) / (n2 - 1)))
    out = s.select("n_on_time", "n_late", "mean_on_time", "mean_late", t.alias("t_statistic"), dof.alias("df"))
    p = t_two_sided_p(F.col("t_statistic"), F.col("df"))
    out = out.withColumn("p_value", F.when(F.col("t_statistic").isNotNull(), p))
    return out.withColumn("reject", _reject(F.col("p_value"), alpha))


def chi_square_test(contingency: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence on the 2 x 2 (one-star, late) counts.

    Rows or columns whose total is 0 are dropped; Yates' correction applies
    at one degree of freedom; with no degree of freedom the statistic is 0
    and p is 1.
    """
    def cell(bad: bool, late: bool) -> Column:
        return F.sum(
            F.when((F.col("is_bad_review") == bad) & (F.col("is_late") == late), F.col("rows")).otherwise(0)
        ).cast("double")

    o = contingency.agg(
        cell(True, True).alias("bl"), cell(True, False).alias("bo"),
        cell(False, True).alias("gl"), cell(False, False).alias("go"),
    )
    bad, good = F.col("bl") + F.col("bo"), F.col("gl") + F.col("go")
    late, on_time = F.col("bl") + F.col("gl"), F.col("bo") + F.col("go")
    n = bad + good
    rows = (bad > 0).cast("int") + (good > 0).cast("int")
    cols = (late > 0).cast("int") + (on_time > 0).cast("int")
    dof = ((rows - 1) * (cols - 1)).cast("int")

    def expected(r: Column, c: Column) -> Column:
        return F.when((r > 0) & (c > 0), r * c / n)

    cells = {
        "bl": expected(bad, late), "bo": expected(bad, on_time),
        "gl": expected(good, late), "go": expected(good, on_time),
    }
    o = o.select(
        *[F.col(k) for k in cells],
        *[v.alias(f"e_{k}") for k, v in cells.items()],
        dof.alias("dof"),
    )

    def term(k: str, yates: bool) -> Column:
        diff = F.abs(F.col(k) - F.col(f"e_{k}"))
        if yates:
            diff = F.greatest(diff - 0.5, F.lit(0.0))
        return F.coalesce(F.pow(diff, 2) / F.col(f"e_{k}"), F.lit(0.0))

    yates_stat = sum((term(k, True) for k in cells), F.lit(0.0))
    plain_stat = sum((term(k, False) for k in cells), F.lit(0.0))
    stat = F.when(F.col("dof") == 0, F.lit(0.0)).when(F.col("dof") == 1, yates_stat).otherwise(plain_stat)
    out = o.select(
        stat.alias("statistic"),
        F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_upper_p(stat, F.col("dof"))).alias("p_value"),
        "dof",
        F.col("e_bl").alias("expected_bad_late"), F.col("e_bo").alias("expected_bad_on_time"),
        F.col("e_gl").alias("expected_good_late"), F.col("e_go").alias("expected_good_on_time"),
    )
    return out.withColumn("reject", _reject(F.col("p_value"), alpha))


def group_summaries(df: DataFrame, group: str, value: str) -> DataFrame:
    """n, mean and within-group sum of squares per group (non-null values)."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            (F.coalesce(F.var_samp(value), F.lit(0.0)) * (F.count(value) - 1)).alias("ss"),
        )
    )


def one_way_anova(fact: DataFrame, group: str = "seller_state", value: str = "delivery_delay",
                  top: int = 5, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA of ``value`` across the ``top`` most frequent groups."""
    sample = keep_top_groups(fact, group, top)
    return anova_of_groups(group_summaries(sample, group, value), alpha)


def anova_of_groups(g: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The ANOVA from n, mean and sum of squares (ss) of each group."""
    w = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    g = g.withColumn("_grand", F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w))
    s = g.agg(
        F.count(F.lit(1)).cast("int").alias("groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("values_used"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("_grand"), 2)).alias("_ssb"),
        F.sum("ss").alias("_ssw"),
    )
    d1 = (F.col("groups") - 1).cast("int")
    d2 = (F.col("values_used") - F.col("groups")).cast("bigint")
    valid = (F.col("groups") >= 2) & (d2 >= 1) & (F.col("_ssw") > 0)
    f = F.when(valid, (F.col("_ssb") / d1) / (F.col("_ssw") / d2))
    out = s.select("groups", "values_used", f.alias("f_statistic"), d1.alias("df_between"), d2.alias("df_within"))
    p = f_upper_p(F.col("f_statistic"), F.col("df_between"), F.col("df_within"))
    out = out.withColumn("p_value", F.when(F.col("f_statistic").isNotNull(), p))
    return out.withColumn("reject", _reject(F.col("p_value"), alpha))


def pearson_test(df: DataFrame, x: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Pearson correlation of complete (x, y) pairs with its two-sided t-test."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    s = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    r = F.when(F.col("n") >= 3, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    s = s.select("n", F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r).alias("r"))
    perfect = F.abs(F.col("r")) >= 1
    dof = (F.col("n") - 2).cast("double")
    t = F.when(~perfect, F.col("r") * F.sqrt(dof / (1 - F.col("r") * F.col("r"))))
    s = s.withColumn("t_statistic", t)
    p = F.when(perfect, F.lit(0.0)).otherwise(t_two_sided_p(F.col("t_statistic"), dof))
    s = s.withColumn("p_value", F.when(F.col("r").isNotNull(), p))
    return s.withColumn("reject", _reject(F.col("p_value"), alpha))


def least_squares_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Line y = intercept + slope * x over complete pairs, with its R squared."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    s = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    out = s.select("n", slope.alias("slope"), "_mx", "_my", "_cov", "_vx", "_vy")
    return out.select(
        "n", "slope",
        (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.pow(F.col("_cov"), 2) / (F.col("_vx") * F.col("_vy"))).alias("r_squared"),
    )


DELAY_EXPLAINED_BY_DISTANCE_SQL = """
WITH s AS (
    SELECT count(*)::BIGINT AS n, covar_samp(delivery_delay, haversine_distance_km) AS c,
           var_samp(haversine_distance_km) AS vx, var_samp(delivery_delay) AS vy,
           avg(haversine_distance_km) AS mx, avg(delivery_delay) AS my
    FROM fact WHERE haversine_distance_km IS NOT NULL AND delivery_delay IS NOT NULL)
SELECT n, CASE WHEN n >= 2 AND vx > 0 THEN c / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - c / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c * c / (vx * vy) END AS r_squared
FROM s
"""


def studentized_range_sf(q: np.ndarray, k: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(Q >= q) for the studentized range of ``k`` means with ``df`` degrees
    of freedom, by Gauss-Legendre quadrature of its integral form.

    P(Q < q) = integral over s of f_s(s) * R(q s), where s ~ sqrt(chi2_df / df)
    and R(w) = k * integral over z of phi(z) (Phi(z) - Phi(z - w))^(k-1).
    """
    z_nodes, z_weights = np.polynomial.legendre.leggauss(160)
    z = 8.0 * z_nodes
    zw = 8.0 * z_weights
    phi = np.exp(-0.5 * z * z) / np.sqrt(2 * np.pi)
    cdf = np.frompyfunc(lambda x: 0.5 * math.erfc(-x / math.sqrt(2.0)), 1, 1)
    big_phi_z = cdf(z).astype(float)
    s_nodes, s_weights = np.polynomial.legendre.leggauss(160)
    out = np.empty(len(q))
    for i, (qi, ki, di) in enumerate(zip(q, k, df)):
        if not (np.isfinite(qi) and qi >= 0 and ki >= 2 and di >= 1):
            out[i] = np.nan
            continue
        spread = 12.0 / math.sqrt(2.0 * di)
        lo, hi = max(0.0, 1.0 - spread), 1.0 + spread
        s = 0.5 * (hi - lo) * s_nodes + 0.5 * (hi + lo)
        sw = 0.5 * (hi - lo) * s_weights
        log_f = (math.log(2.0) + (di / 2) * math.log(di / 2) - math.lgamma(di / 2)
                 + (di - 1) * np.log(s) - di * s * s / 2)
        w = qi * s
        inner = cdf(z[None, :] - w[:, None]).astype(float)
        band = np.clip(big_phi_z[None, :] - inner, 0.0, 1.0)
        r = ki * (band ** (ki - 1) * phi[None, :] * zw[None, :]).sum(axis=1)
        out[i] = min(1.0, max(0.0, 1.0 - float((np.exp(log_f) * r * sw).sum())))
    return out


def studentized_range_critical(alpha: float, k: float, df: float, tol: float = 1e-7) -> float:
    """The q with P(Q >= q) = alpha, by bisection on ``studentized_range_sf``."""
    lo, hi = 0.0, 1.0
    while studentized_range_sf(np.array([hi]), np.array([k]), np.array([df]))[0] > alpha:
        hi *= 2.0
    while hi - lo > tol * max(1.0, hi):
        mid = 0.5 * (lo + hi)
        if studentized_range_sf(np.array([mid]), np.array([k]), np.array([df]))[0] > alpha:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@F.pandas_udf(DoubleType())
def _tukey_p(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(studentized_range_sf(q.to_numpy(float), k.to_numpy(float), df.to_numpy(float)))


def _tukey_critical(alpha: float):
    @F.pandas_udf(DoubleType())
    def critical(k: pd.Series, df: pd.Series) -> pd.Series:
        cache: dict[tuple[float, float], float] = {}
        out = []
        for ki, di in zip(k.to_numpy(float), df.to_numpy(float)):
            if not (ki >= 2 and di >= 1):
                out.append(np.nan)
                continue
            if (ki, di) not in cache:
                cache[(ki, di)] = studentized_range_critical(alpha, ki, di)
            out.append(cache[(ki, di)])
        return pd.Series(out, dtype=float)
    return critical


def tukey_pairs(df: DataFrame, group: str = "seller_state", value: str = "delivery_delay",
                top: int = 5, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer post-hoc comparison of group means after the ANOVA, with
    the simultaneous confidence interval of each difference at ``1 - alpha``.

    The groups are the ``top`` most frequent values of ``group``; the pair
    table therefore has at most top * (top - 1) / 2 rows, and only the
    p-value of the studentized range runs in Python, on those rows.
    """
    g = group_summaries(keep_top_groups(df, group, top), group, value)
    w = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    g = g.withColumns(
        {
            "_k": F.count(F.lit(1)).over(w),
            "_df": F.sum("n").over(w) - F.count(F.lit(1)).over(w),
            "_ssw": F.sum("ss").over(w),
        }
    )
    a = g.select(*[F.col(c).alias(f"a_{c}") for c in g.columns])
    b = g.select(*[F.col(c).alias(f"b_{c}") for c in g.columns])
    pairs = a.join(F.broadcast(b), F.col(f"a_{group}") < F.col(f"b_{group}"))
    msw = F.try_divide(F.col("a__ssw"), F.col("a__df"))
    se = F.sqrt(msw / 2 * (1.0 / F.col("a_n") + 1.0 / F.col("b_n")))
    diff = F.col("a_mean") - F.col("b_mean")
    q = F.when(se > 0, F.abs(diff) / se)
    out = pairs.select(
        F.col(f"a_{group}").alias("group_a"), F.col(f"b_{group}").alias("group_b"),
        F.col("a_mean").alias("mean_a"), F.col("b_mean").alias("mean_b"),
        diff.alias("mean_diff"), se.alias("std_error"), q.alias("q_statistic"),
        F.col("a__k").cast("int").alias("groups"), F.col("a__df").cast("bigint").alias("df"),
    )
    out = out.withColumns(
        {
            "p_value": F.when(
                F.col("q_statistic").isNotNull(), _tukey_p(F.col("q_statistic"), F.col("groups"), F.col("df"))
            ),
            "q_critical": _tukey_critical(alpha)(F.col("groups"), F.col("df")),
        }
    )
    half_width = F.col("q_critical") * F.col("std_error")
    out = out.withColumns(
        {"ci_lower": F.col("mean_diff") - half_width, "ci_upper": F.col("mean_diff") + half_width}
    )
    return out.withColumn("reject", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
