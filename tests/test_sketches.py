import random

from rillet.operators import sketches


def test_count_min_never_under_counts(spark):
    rnd = random.Random(7)
    words = ["ripple"] * 3000 + [f"w{rnd.randrange(4000)}" for _ in range(20000)] + ["", "Ripple", "ripple "]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "value STRING")
    n = len(words) + 1
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    got = {r.word: r["count"] for r in sketches.approx_key_counts(df).collect()}
    assert set(got) == set(exact)
    assert all(got[w] >= c for w, c in exact.items())
    within = sum(got[w] <= c + 0.001 * n for w, c in exact.items())
    assert within >= 0.99 * len(exact)


def test_distinct_estimate_within_bound(spark):
    df = spark.range(0, 50_000).selectExpr("cast(id % 20011 as string) as value")
    est = sketches.approx_distinct(df, "value", "d").first().d
    assert abs(est - 20011) <= 0.05 * 20011
    est8 = sketches.approx_distinct(df.repartition(8), "value", "d").first().d
    assert est8 == est


def test_heavy_hitters(spark):
    words = ["hot"] * 50 + ["warm"] * 2 + [f"w{i}" for i in range(948)]
    df = spark.createDataFrame([(w,) for w in words], "value STRING")
    got = {r.word: (r["count"], r.share) for r in sketches.heavy_hitters(df).collect()}
    assert got == {"hot": (50, 0.05)}
