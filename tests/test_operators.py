import random

import numpy as np
from pyspark.sql import functions as F

from playmart.operators import overlap
from playmart.operators.checks import column_profile, duplicate_keys, width_report
from playmart.operators.keys import with_surrogate_key
from playmart.operators.pagerank import pagerank
from playmart.operators.ranking import latest_per_key, mean_group_size, top_k_by_count, top_k_per_group
from playmart.operators.sequence import running_total, time_bucket, with_previous
from playmart.streaming.logs import gap_sessions


def _skewed(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 8)  # user 1 holds a large share
        rows.append((user, rnd.randint(0, 20) * 900_000, rnd.randint(0, 3), rnd.choice(["free", "paid"])))
    return spark.createDataFrame(rows, "user_id int, ts long, item int, level string"), rows


def test_with_previous_matches_brute_force(spark):
    df, rows = _skewed(spark)
    df = df.dropDuplicates(["user_id", "ts", "item", "level"])
    got = with_previous(df, ["user_id"], ["ts", "item", "level"], ["level", "ts"], time_bucket("ts", 3_600_000))
    pairs = {}
    for r in got.collect():
        pairs[(r["user_id"], r["ts"], r["item"], r["level"])] = (r["prev_level"], r["prev_ts"])
    want = {}
    for user in {k[0] for k in pairs}:
        seq = sorted(k for k in pairs if k[0] == user)
        for a, b in zip([None] + seq, seq):
            want[b] = (None, None) if a is None else (a[3], a[1])
    assert pairs == want


def test_running_total_matches_brute_force(spark):
    df, rows = _skewed(spark)
    got = running_total(df.withColumn("one", F.lit(1)), ["user_id"], ["ts"], "one",
                        time_bucket("ts", 3_600_000), "n")
    res = {(r["user_id"], r["ts"]): r["n"] for r in got.collect()}
    for (u, t), n in res.items():
        assert n == sum(1 for r in rows if r[0] == u and r[1] <= t)


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    plays = [(1 if rnd.random() < 0.5 else 2, rnd.randint(0, 40) * 600_000) for _ in range(200)]
    plays += [(3, 0), (3, 1_800_000), (3, 3_600_001)]  # exactly 30 minutes joins, one more ms splits
    got = {(r["user_id"], r["session_start"]): (r["session_end"], r["plays"])
           for r in gap_sessions(spark.createDataFrame(plays, "user_id int, ts long")).collect()}
    want = {}
    for user in {p[0] for p in plays}:
        ts = sorted(p[1] for p in plays if p[0] == user)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev > 1_800_000:
                want[(user, start)] = (prev, n)
                start, n = t, 0
            prev, n = t, n + 1
        want[(user, start)] = (prev, n)
    assert got == want
    assert got[(3, 0)] == (1_800_000, 2) and got[(3, 3_600_001)] == (3_600_001, 1)


def test_most_shared_matches_brute_force(spark):
    """Several small blocks, and one member who has every item."""
    rnd = random.Random(2)
    has = {(f"i{rnd.randint(0, 19):02}", rnd.randint(1, 15)) for _ in range(90)} | {(f"i{i:02}", 0) for i in range(20)}
    rows = [*has, *list(has)[:10], ("alone", 99), (None, 1), ("i00", None)]
    got = {(r["item"], r["rank"]): (r["other"], r["shared"]) for r in overlap.most_shared(
        spark.createDataFrame(rows, "item string, member int"), "item", "member", 3, size=8).collect()}
    want = {}
    for a in {i for i, _ in has}:
        shared = sorted((-len({m for i, m in has if i == a} & {m for i, m in has if i == b}), b) for b in {i for i, _ in has} - {a})
        want |= {(a, k + 1): (b, -n) for k, (n, b) in enumerate(shared[:3])}
    assert got == want


def test_most_shared_counts_several_busy_members(spark):
    """Most members are busy here, and some items have no other members."""
    rnd = random.Random(8)
    has = {(f"i{rnd.randint(0, 24):02}", rnd.randint(1, 9)) for _ in range(80)} | {(f"j{i}", 50) for i in range(9)} | {(f"i{i:02}", 51) for i in range(12)}
    got = {(r["item"], r["rank"]): (r["other"], r["shared"]) for r in overlap.most_shared(
        spark.createDataFrame([*has], "item string, member int"), "item", "member", 3, size=8).collect()}
    of = {a: {m for i, m in has if i == a} for a, _ in has}
    want = {}
    for a in of:
        shared = sorted((-len(of[a] & of[b]), b) for b in of if b != a and of[a] & of[b])
        want |= {(a, k + 1): (b, -n) for k, (n, b) in enumerate(shared[:3])}
    assert got == want


def test_surrogate_key_dense(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    ids = [r["k"] for r in with_surrogate_key(df, "k", ["a", "b"], start=5, buckets=7).collect()]
    assert sorted(ids) == list(range(5, 1005))


def test_top_k_ties_and_groups(spark):
    df = spark.createDataFrame([(k,) for k in "abcdefghijkl" for _ in range(2)] + [("z",)] * 5, "k string")
    top = [tuple(r) for r in top_k_by_count(df, "k", "n", 10).collect()]
    assert top[0] == ("z", 5) and [t[0] for t in top[1:]] == list("abcdefghi")
    counts = spark.createDataFrame([("g", "x", 3), ("g", "y", 3), ("g", "w", 1), ("h", "x", 1)],
                                   "g string, k string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(counts, "g", "n", "k", 2).collect())
    assert got == [("g", "x", 3, 1), ("g", "y", 3, 2), ("h", "x", 1, 1)]


def test_mean_group_size(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "s int")
    assert mean_group_size(df, "s", "m").first()["m"] == 1.5
    assert mean_group_size(df, "s", "m", integer=True).first()["m"] == 1
    empty = spark.createDataFrame([], "s int")
    assert mean_group_size(empty, "s", "m").first()["m"] is None
    assert mean_group_size(empty, "s", "m", integer=True).first()["m"] is None
    nulls = spark.createDataFrame([(None,), (None,), (1,)], "s int")
    assert mean_group_size(nulls, "s", "m").first()["m"] == 1.5


def test_latest_per_key_null_order(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, None), (1, 5, "b"), (2, None, "c")],
                               "k int, ts long, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["ts", "v"], ["v"]).collect()}
    assert got == {1: "b", 2: "c"}


def test_checks(spark):
    df = spark.createDataFrame([(1, "é" * 129, ""), (1, "x", None), (None, "y", "q")], "k int, s string, t string")
    assert [tuple(r) for r in duplicate_keys(df, "k").collect()] == [(1, 2)]
    w = {r["column_name"]: (r["over_limit"], r["max_bytes"]) for r in width_report(df, "t1").collect()}
    assert w == {"s": (1, 258), "t": (0, 1)}
    prof = {r["column_name"]: tuple(r)[1:] for r in column_profile(df).collect()}
    assert prof == {"k": (3, 1, 0, 1), "s": (3, 0, 0, 3), "t": (3, 1, 1, 2)}


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(11)
    names = [f"n{i}" for i in range(12)]
    edges = {(rnd.choice(names[:9]), rnd.choice(names)) for _ in range(30)}
    edges = [(a, b, float(rnd.randint(1, 5))) for a, b in edges if a != b]
    got = {r["node"]: r["rank"] for r in pagerank(
        spark.createDataFrame([(n,) for n in names], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dangling / n)
    for name, i in idx.items():
        assert abs(got[name] - r[i]) <= 1e-6 * r[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9
