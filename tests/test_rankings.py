"""Rankings, samples and concentration curves against brute force."""
from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from deliverylens.operators import ranking


def fact_rows(spark, per_seller):
    rows = []
    for seller, (total, late) in per_seller.items():
        rows += [(seller, "ST", i < late) for i in range(total)]
    return spark.createDataFrame(rows, "seller_id string, seller_state string, is_late boolean")


def brute_pareto(per_seller, min_rows=10):
    eligible = [(s, t, lt) for s, (t, lt) in per_seller.items() if t >= min_rows]
    eligible.sort(key=lambda r: (-r[2], r[0]))
    total = sum(r[2] for r in eligible)
    out, run = {}, 0
    for i, (s, t, lt) in enumerate(eligible, 1):
        run += lt
        out[s] = (i, run, run * 100 / total if total else None, i * 100 / len(eligible))
    return out


def test_pareto_curve_matches_brute_force_with_many_ties(spark):
    rnd = random.Random(3)
    # Ids share a few leading characters, so tie groups span several prefixes.
    ids = [rnd.choice(["0000", "00", "0001", "ffff", "f"]) + f"{rnd.getrandbits(16):04x}" for _ in range(160)]
    per_seller = {sid: (t, rnd.choice([0, 0, 0, 1, 2, 2, 5, min(t, 9)]))
                  for sid, t in zip(ids, (rnd.choice([5, 10, 12, 30]) for _ in ids))}
    got = {r["seller_id"]: r for r in ranking.seller_pareto_curve(fact_rows(spark, per_seller)).collect()}
    want = brute_pareto(per_seller)
    assert set(got) == set(want)
    for s, (rank, cum, pct_late, pct_sellers) in want.items():
        r = got[s]
        assert (r["rank"], r["cumulative_late"]) == (rank, cum)
        assert r["pct_of_late"] == pytest.approx(pct_late)
        assert r["pct_of_sellers"] == pytest.approx(pct_sellers)


def test_pareto_cutoff_examples(spark):
    curve = ranking.seller_pareto_curve(fact_rows(spark, {"a": (10, 5), "b": (10, 3), "c": (10, 1), "d": (10, 1)}))
    r = ranking.seller_pareto_cutoff(curve).first()
    assert (r["eligible_sellers"], r["total_late"], r["sellers_for_80"], r["pct_of_sellers"]) == (4, 10, 2, 50.0)
    zero = ranking.seller_pareto_cutoff(ranking.seller_pareto_curve(fact_rows(spark, {"a": (10, 0)}))).first()
    assert zero["sellers_for_80"] is None and zero["pct_of_sellers"] is None and zero["total_late"] == 0


def test_state_pareto_counts_late_rows_of_the_top_states(spark):
    rows = [("SP", True)] * 6 + [("RJ", True)] * 3 + [("MG", True)] + [("MG", False)] * 5 + [(None, True)] * 4
    df = spark.createDataFrame(rows, "seller_state string, is_late boolean")
    r = ranking.state_pareto(df).first()
    assert (r["states"], r["total_late"], r["states_for_80"], r["late_in_top_states"]) == (3, 10, 2, 9)
    assert r["pct_of_states"] == pytest.approx(200 / 3)


def test_rolling_mean_counts_rows_not_months(spark):
    df = spark.createDataFrame([("2017-01", 1.0), ("2017-02", 2.0), ("2017-04", 6.0)], "order_month string, v double")
    got = [r["rolling_avg_delay"] for r in ranking.rolling_mean(df, "order_month", "v").orderBy("order_month").collect()]
    assert got == [None, None, 3.0]


def test_hash_sample_is_stable_across_partitionings(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("v"))
    a = {r["k"] for r in ranking.hash_sample(df.repartition(3), ["k"], 500).collect()}
    b = {r["k"] for r in ranking.hash_sample(df.repartition(11, "v"), ["k"], 500).collect()}
    assert a == b and len(a) == 500
    assert ranking.hash_sample(df, ["k"], 5000).count() == 2000


def test_hash_sample_keeps_the_smallest_hashes(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    hashes = df.select("k", F.xxhash64(F.lit(42), F.col("k")).alias("h")).collect()
    want = {k for _, k in sorted((h, k) for k, h in hashes)[:700]}
    assert {r["k"] for r in ranking.hash_sample(df, ["k"], 700).collect()} == want


def test_top_k_ranks_with_key_tie_break(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "k string, n int")
    got = [(r["rank"], r["k"]) for r in ranking.top_k(df, [F.desc("n"), F.asc("k")], 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
