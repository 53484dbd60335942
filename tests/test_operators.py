"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rigflow.operators.hierarchy import ancestors
from rigflow.operators.sequence import chunked, with_successor
from rigflow.operators.similarity import similar_pairs, word_sets
from rigflow.operators.upsert import render_as_text, sentinel_to_null, upsert
from rigflow.functions.versions import latest_per_key


def test_successor_matches_plain_window_with_hot_group(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1500):
        g = "hot" if i % 2 == 0 else (None if i % 97 == 0 else f"g{i % 40}")
        t = dt.datetime(2021, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 5000))
        rows.append((g, t, i % 7, rnd.choice(["A", "B", None])))
    # exact repeats and equal times
    rows += rows[:30]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, n long, c string")
    got = with_successor(df, "g", ["t", "n", "c"], ["t", "c"], chunk_rows=25)
    w = Window.partitionBy("g").orderBy(*[F.col(x).asc_nulls_first() for x in ["t", "n", "c"]])
    want = df.select("*", F.lead("t").over(w).alias("next_t"), F.lead("c").over(w).alias("next_c"))
    key = lambda r: (r["g"] or "", r["t"], r["n"], r["c"] or "", r["next_t"] or dt.datetime.min, r["next_c"] or "")
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_latest_per_key_ties_go_to_greatest_row_null_lowest(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("k", t, None), ("k", t, "a"), ("k", t, "b"), ("k", t - dt.timedelta(days=1), "z"), ("j", t, None)],
        "k string, ts timestamp_ntz, v string",
    )
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], "ts").collect()}
    assert got == {"k": "b", "j": None}


def test_upsert_replaces_matched_rows_keeps_others_and_inserts(spark):
    target = spark.createDataFrame(
        [("1", "old", 1), ("1", "old-dup", 1), ("2", "keep", 2), ("3", "x", 3)], "k string, v string, n int"
    )
    kept = spark.createDataFrame([("1", None, 10), ("4", "new", 4)], "k string, v string, n int")
    got = sorted(tuple(r) for r in upsert(target, kept, "k").collect())
    assert got == sorted([("1", None, 10), ("1", None, 10), ("2", "keep", 2), ("3", "x", 3), ("4", "new", 4)])


def test_sentinel_and_text_rendering(spark):
    df = spark.createDataFrame(
        [("Null", "null", dt.datetime(2024, 5, 1, 8, 30, 0, 120000), 5), (None, " Null", dt.datetime(2024, 5, 1), None)],
        "a string, b string, t timestamp_ntz, n long",
    )
    cleaned = sentinel_to_null(df).collect()
    assert cleaned[0]["a"] is None and cleaned[0]["b"] == "null" and cleaned[1]["b"] == " Null"
    text = render_as_text(df).collect()
    assert text[0]["t"] == "2024-05-01 08:30:00.12" and text[1]["t"] == "2024-05-01 00:00:00"
    assert text[0]["n"] == "5" and text[1]["n"] is None and text[1]["a"] is None


def test_ancestors_follow_chains_and_stop_at_cycles(spark):
    edges = spark.createDataFrame(
        [("b", "a"), ("c", "b"), ("d", "c"), ("x", "y"), ("y", "z"), ("z", "x"), ("s", "s")],
        "child string, parent string",
    )
    got = sorted(tuple(r) for r in ancestors(edges).collect())
    want = sorted([
        ("b", "a", 1), ("c", "b", 1), ("c", "a", 2), ("d", "c", 1), ("d", "b", 2), ("d", "a", 3),
        ("x", "y", 1), ("x", "z", 2), ("y", "z", 1), ("y", "x", 2), ("z", "x", 1), ("z", "y", 2),
    ])
    assert got == want


def test_similar_pairs_match_brute_force(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(12)]
    rows = []
    for i in range(160):
        words = rnd.sample(vocab, rnd.randint(1, 6))
        if i % 5 == 0 and rows:
            words = list(rows[-1][2])  # a near or exact copy of the previous text
            if rnd.random() < 0.5:
                words.append("extra")
        rows.append((f"n{i:03d}", f"e{i % 6}" if i % 13 else None, words))
    df = spark.createDataFrame([(a, b, " ".join(w).upper()) for a, b, w in rows], "id string, grp string, txt string")
    docs = df.select("id", "grp", word_sets("txt").alias("ws"))
    got = {(r["id_a"], r["id_b"]): round(r["sim"], 9) for r in similar_pairs(docs, "id", "grp", "ws", 0.8).collect()}
    sets = {a: (g, set(w.lower() for w in ws)) for a, g, ws in rows}
    want = {}
    for (a, (ga, sa)), (b, (gb, sb)) in itertools.combinations(sorted(sets.items()), 2):
        if ga is not None and ga == gb and sa and sb:
            sim = len(sa & sb) / len(sa | sb)
            if sim >= 0.8:
                want[(a, b)] = round(sim, 9)
    assert want and got == want


def test_salted_left_join_equals_plain_left_join(spark):
    from rigflow.operators.skew import salted_left_join

    left = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3), ("none", 4), (None, 5)], "k string, a int"
    )
    right_rows = [("hot", i % 7) for i in range(200)] + [("cold", 1), ("cold", 1), ("other", 9)]
    right = spark.createDataFrame(right_rows, "rk string, b int")
    got = salted_left_join(left, right, "k", "rk", hot_rows=10)
    want = left.join(right, left["k"] == right["rk"], "left")
    norm = lambda df: sorted((r["k"] or "", r["a"], r["rk"] or "", -1 if r["b"] is None else r["b"]) for r in df.collect())
    assert norm(got) == norm(want)


def test_exact_median_matches_sorting(spark):
    import statistics

    from rigflow.operators.quantiles import exact_median

    rnd = random.Random(5)
    rows = [("hot", rnd.randint(-10**12, 10**12)) for _ in range(3001)]
    rows += [("even", v) for v in (5, 1, 9, 7)] + [("one", 42), ("dups", 3), ("dups", 3), ("dups", 3), ("dups", 8)]
    rows += [(None, 11), (None, 12), ("nulls", None), ("nulls", 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, "g", "v", bins=16).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: (len(vs), float(statistics.median(vs))) for g, vs in groups.items()}
    assert got == want


def test_platform_predicates_cover_each_code_once():
    from rigflow.sources.jdbc import platform_predicates

    assert platform_predicates("loc", ["900001", "90'2"]) == ["loc LIKE '900001%'", "loc LIKE '90''2%'"]


def test_successor_of_a_hot_group_over_years(spark):
    """A group past the default chunk size whose events span several years, one a minute."""
    from pyspark.sql import functions as F

    from rigflow.operators.sequence import with_successor

    n = 2_000_100
    events = spark.range(n).select(
        F.lit("g").alias("g"), "id", F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, cast(id as int), 0)").alias("at")
    )
    found = with_successor(events, "g", ["at"], ["id"])
    right = F.col("next_id").eqNullSafe(F.when(F.col("id") < n - 1, F.col("id") + 1))
    assert found.agg(F.count("*"), F.count_if(right)).first() == (n, n)


def test_successor_chunks_stay_even_when_events_come_in_a_burst(spark):
    """A third of the events fall into one of 1,000 days; each is followed by the next, in chunks of like size."""
    n = 30_000
    at = F.when(F.col("id") < n // 3, F.col("id") * 1000).otherwise(F.col("id") * 2_880_000)
    events = spark.range(n).select(F.lit("g").alias("g"), "id", F.timestamp_add("MILLISECOND", at, F.lit("2020-01-01").cast("timestamp_ntz")).alias("at"))
    cut = chunked(events, "g", "at", 1000)
    sizes = [r["count"] for r in cut.groupBy("__chunk").count().collect()]
    assert 25 <= len(sizes) <= 40 and max(sizes) <= 2000
    found = with_successor(events, "g", ["at"], ["id"], chunk_rows=1000)
    assert found.where(~F.col("next_id").eqNullSafe(F.when(F.col("id") < n - 1, F.col("id") + 1))).count() == 0


def test_equal_texts_are_compared_once(spark):
    """Three hundred equal notes and one that is nearly the same; every pair of them comes back."""
    rows = [(f"{i:04d}", "E1", "vazamento na bomba de agua do convés") for i in range(300)] + [("9999", "E1", "vazamento na bomba de agua do convés hoje"), ("0000x", "E2", "vazamento na bomba de agua do convés")]
    docs = spark.createDataFrame(rows, "id string, grp string, text string").withColumn("ws", word_sets("text"))
    found = similar_pairs(docs, "id", "grp", "ws", 0.8).collect()
    assert len({(r.id_a, r.id_b) for r in found}) == len(found) == 300 * 299 // 2 + 300
    assert {r.sim for r in found if r.id_b == "9999"} == {7 / 8} and all(r.id_a < r.id_b and r.grp == "E1" for r in found)
