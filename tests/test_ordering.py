import random

from rinkcast.operators import ordering
from rinkcast.operators.ordering import bucket_of, expanding_folds, fold_plan, in_order, row_index, train_rows


def test_row_index_is_exact_position(spark):
    keys = [f"{random.Random(i).randint(0, 10**9):012d}-{i}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["row_index"] for r in row_index(df, ["k"], buckets=7).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_thousands_of_buckets(spark):
    bounds = [(f"{i:05d}", i % 3) for i in range(1, 12000, 4)]
    df = spark.createDataFrame([(f"{i:05d}", i % 3) for i in range(12001)] + [(None, 0)], "k string, n int")
    found = df.select("k", bucket_of([df["k"], df["n"]], bounds).alias("bucket")).collect()
    assert [r["bucket"] for r in found] == [(i + 3) // 4 for i in range(12001)] + [len(bounds)]


def test_row_index_empty(spark):
    df = spark.createDataFrame([], "k string")
    assert row_index(df, ["k"]).count() == 0


def test_rows_in_order_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 200)
    rows = [(f"{(i * 7919) % 500:03d}" if i % 50 else None, (i * 31) % 7 if i % 11 else None) for i in range(2000)]
    found = in_order(spark.createDataFrame(rows, "k string, n int").repartition(5), "k", "n")
    assert found.rdd.getNumPartitions() == 8 and len([p for p in found.select("k").rdd.glom().collect() if p]) > 4
    assert [tuple(r) for r in found.collect()] == sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0))


def test_sorting_a_table_samples_its_key_alone(spark, sf0001):
    from rinkcast.jobs import rolling_full_table
    plan = rolling_full_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan


def test_split_sizes():
    assert [train_rows(n) for n in (30, 664, 5946, 60475)] == [24, 531, 4756, 48380]
    import math
    assert all(train_rows(n) == n - math.ceil(0.2 * n) for n in range(1, 20000))


def test_fold_plans():
    assert [(s, e) for _, s, e in fold_plan(24)] == [(8, 16), (16, 24)]
    assert [s for _, s, _ in fold_plan(200)] == [35, 68, 101, 134, 167]


def test_fold_rows_train_only_before_test(spark):
    df = spark.createDataFrame([(f"g{i:04d}", i) for i in range(200)], "game_id string, row_index long")
    rows = expanding_folds(df, 200).collect()
    for fold, start, end in fold_plan(200):
        tr = sorted(r["row_index"] for r in rows if r["fold"] == fold and r["role"] == "train")
        te = sorted(r["row_index"] for r in rows if r["fold"] == fold and r["role"] == "test")
        assert tr == list(range(start)) and te == list(range(start, end))
