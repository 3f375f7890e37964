"""Hypothesis tests against published worked examples and brute force."""
from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from deliverylens.operators import hypothesis


def score_rows(spark, on_time, late):
    rows = [(s, False) for s in on_time] + [(s, True) for s in late]
    return spark.createDataFrame(rows, "review_score int, is_late boolean")


def test_student_t_worked_example(spark):
    r = hypothesis.student_t_test(score_rows(spark, [5, 4, 5, 4, 5, 3], [1, 3, 1, 4])).first()
    assert r["t_statistic"] == pytest.approx(2.874798, abs=1e-6)
    assert r["df"] == 8
    assert r["p_value"] == pytest.approx(0.020676, abs=1e-6)
    assert r["reject"] is False


def test_welch_t_worked_example(spark):
    r = hypothesis.welch_t_test(score_rows(spark, [5, 4, 5, 4, 5, 3], [1, 3, 1, 4])).first()
    assert r["t_statistic"] == pytest.approx(2.538365, abs=1e-6)
    assert r["df"] == pytest.approx(4.203825, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.061128, abs=1e-6)


def test_t_tests_null_with_too_few_scores(spark):
    df = score_rows(spark, [5, 4, None], [2])
    for test in (hypothesis.student_t_test, hypothesis.welch_t_test):
        r = test(df).first()
        assert r["t_statistic"] is None and r["p_value"] is None and r["reject"] is False


def contingency(spark, bad_late, bad_on_time, good_late, good_on_time):
    return spark.createDataFrame(
        [(True, True, bad_late), (True, False, bad_on_time), (False, True, good_late), (False, False, good_on_time)],
        "is_bad_review boolean, is_late boolean, rows bigint",
    )


def test_chi_square_yates_worked_example(spark):
    r = hypothesis.chi_square_test(contingency(spark, 10, 20, 30, 40)).first()
    assert r["statistic"] == pytest.approx(0.446429, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.504036, abs=1e-6)
    assert r["dof"] == 1
    assert r["expected_bad_late"] == pytest.approx(30 * 40 / 100)


def test_chi_square_without_degrees_of_freedom(spark):
    r = hypothesis.chi_square_test(contingency(spark, 0, 20, 0, 40)).first()
    assert r["dof"] == 0 and r["statistic"] == 0 and r["p_value"] == 1
    assert r["expected_bad_late"] is None and r["expected_bad_on_time"] == pytest.approx(20)


def test_anova_worked_example(spark):
    rows = [("a", x) for x in (1, 2, 3)] + [("b", x) for x in (2, 3, 4)] + [("c", x) for x in (5, 6, 7)]
    df = spark.createDataFrame(rows, "seller_state string, delivery_delay bigint")
    r = hypothesis.one_way_anova(df).first()
    assert r["f_statistic"] == pytest.approx(13.0)
    assert (r["df_between"], r["df_within"], r["groups"], r["values_used"]) == (2, 6, 3, 9)
    assert r["p_value"] == pytest.approx(0.006592, abs=1e-6)


def test_pearson_against_numpy_and_edge_cases(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = 0.3 * x + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    r = hypothesis.pearson_test(df, "x", "y").first()
    expected = np.corrcoef(x, y)[0, 1]
    assert r["n"] == 200 and r["r"] == pytest.approx(expected, abs=1e-12)
    assert r["t_statistic"] == pytest.approx(expected * math.sqrt(198 / (1 - expected ** 2)), rel=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    c = hypothesis.pearson_test(const, "x", "y").first()
    assert c["r"] is None and c["p_value"] is None and c["reject"] is False
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    assert hypothesis.pearson_test(line, "x", "y").first()["p_value"] == 0.0


def test_least_squares_against_numpy(spark):
    x = np.arange(10, dtype=float)
    y = 2.0 + 0.5 * x + np.array([0.1, -0.2, 0.0, 0.3, -0.1, 0.2, -0.3, 0.1, 0.0, -0.1])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = hypothesis.least_squares_fit(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)
    assert r["r_squared"] == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)


def test_studentized_range_matches_known_quantiles():
    # Upper 5% points of the studentized range (k, df): (3, 10) 3.877, (5, 120) 3.917.
    p = hypothesis.studentized_range_sf(np.array([3.877, 3.917]), np.array([3.0, 5.0]), np.array([10.0, 120.0]))
    assert p == pytest.approx([0.05, 0.05], abs=2e-4)


def test_tukey_two_groups_equals_student_t(spark):
    rows = [("a", x) for x in (1, 2, 3, 5)] + [("b", x) for x in (4, 6, 7, 8, 9)]
    df = spark.createDataFrame(rows, "seller_state string, delivery_delay bigint")
    pair = hypothesis.tukey_pairs(df).first()
    t_rows = [(float(v), s == "b") for s, v in rows]
    t = hypothesis.student_t_test(spark.createDataFrame(t_rows, "review_score double, is_late boolean")).first()
    assert pair["q_statistic"] == pytest.approx(abs(t["t_statistic"]) * math.sqrt(2))
    assert pair["p_value"] == pytest.approx(t["p_value"], abs=1e-6)


def test_tukey_pairs_cover_each_pair_once(spark):
    rows = [(s, float(v)) for s in "abcde" for v in range(ord(s) % 7, ord(s) % 7 + 6)]
    df = spark.createDataFrame(rows, "seller_state string, delivery_delay double")
    got = {(r["group_a"], r["group_b"]) for r in hypothesis.tukey_pairs(df).collect()}
    assert got == set(combinations("abcde", 2))


def t_tail(t, dof):
    """Two-sided Student's t tail by numeric integration of the density."""
    x = np.linspace(abs(t), abs(t) + 60 * max(1.0, math.sqrt(dof / max(dof - 2, 1))), 400001)
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    pdf = np.exp(log_c - (dof + 1) / 2 * np.log1p(x * x / dof))
    return 2 * np.trapezoid(pdf, x)


def test_jobs_match_brute_force_on_the_fact(spark, small_dir):
    from deliverylens import jobs

    fact = jobs.cleaned_standard(spark, small_dir).toPandas()
    scored = fact.dropna(subset=["review_score"])
    a = scored.loc[~scored.is_late, "review_score"].astype(float).to_numpy()
    b = scored.loc[scored.is_late, "review_score"].astype(float).to_numpy()
    n1, n2 = len(a), len(b)
    sp2 = ((n1 - 1) * a.var(ddof=1) + (n2 - 1) * b.var(ddof=1)) / (n1 + n2 - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / n1 + 1 / n2))
    r = jobs.student_t_test(spark, small_dir).first()
    assert r["t_statistic"] == pytest.approx(t) and r["df"] == n1 + n2 - 2
    assert r["p_value"] == pytest.approx(t_tail(t, n1 + n2 - 2), rel=1e-4, abs=1e-12)
    u1, u2 = a.var(ddof=1) / n1, b.var(ddof=1) / n2
    tw = (a.mean() - b.mean()) / math.sqrt(u1 + u2)
    dw = (u1 + u2) ** 2 / (u1 ** 2 / (n1 - 1) + u2 ** 2 / (n2 - 1))
    w = jobs.welch_t_test(spark, small_dir).first()
    assert w["t_statistic"] == pytest.approx(tw) and w["df"] == pytest.approx(dw)
    assert w["p_value"] == pytest.approx(t_tail(tw, dw), rel=1e-4, abs=1e-12)
    pairs = fact.dropna(subset=["haversine_distance_km", "delivery_delay"])
    rr = np.corrcoef(pairs.haversine_distance_km.astype(float), pairs.delivery_delay.astype(float))[0, 1]
    c = jobs.distance_delay_correlation(spark, small_dir).first()
    assert c["n"] == len(pairs) and c["r"] == pytest.approx(rr)
    tc = rr * math.sqrt((len(pairs) - 2) / (1 - rr * rr))
    assert c["p_value"] == pytest.approx(t_tail(tc, len(pairs) - 2), rel=1e-4, abs=1e-12)
    states = fact.dropna(subset=["seller_state"]).seller_state.value_counts()
    top = sorted(states.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    groups = [fact.loc[fact.seller_state == s, "delivery_delay"].dropna().astype(float).to_numpy() for s, _ in top]
    grand = np.concatenate(groups).mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), sum(len(g) for g in groups)
    an = jobs.one_way_anova(spark, small_dir).first()
    assert an["f_statistic"] == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)))
    assert (an["groups"], an["values_used"]) == (k, n)


def test_tukey_interval_matches_the_p_value(spark):
    rows = [(s, float(v)) for s in "abc" for v in range(ord(s) % 5, ord(s) % 5 + 8)]
    df = spark.createDataFrame(rows, "seller_state string, delivery_delay double")
    for r in hypothesis.tukey_pairs(df).collect():
        crit = hypothesis.studentized_range_sf(np.array([r["q_critical"]]), np.array([3.0]), np.array([r["df"]]))[0]
        assert crit == pytest.approx(0.05, abs=1e-5)
        excludes_zero = r["ci_lower"] > 0 or r["ci_upper"] < 0
        assert excludes_zero == r["reject"]
