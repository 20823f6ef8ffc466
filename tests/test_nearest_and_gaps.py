"""Nearest neighbours and distribution gaps against direct computations."""

import numpy as np
import pytest

from table_checks import assert_matches_sql
from skora.functions.vectors import unit_rows
from skora.operators import nearest
from skora.operators.nearest import nearest_rows
from skora.operators.profile import distribution_gaps
from skora.plans import curation


def test_neighbours_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    base = np.round(rng.standard_normal((600, 5)), 1)
    base[100:400] = base[7]  # a large group of copies
    base[3] = 0
    queries = np.vstack([base[7], base[50], np.zeros(5), rng.standard_normal((40, 5))])
    schema = "embedding array<float>"
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)] + [(9999, None)], f"id bigint, {schema}").repartition(7)
    asked = spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(queries)] + [("null", None)], f"name string, {schema}")
    got = {}
    for r in nearest_rows(asked, rows, "name", "id", k=4, slice_queries=16).orderBy("name", "rank").collect():
        got.setdefault(r.name, []).append((r.id, round(r.similarity, 9)))

    def unit(m):
        m = m.astype(np.float32).astype(float)
        return m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-30)

    similar = np.round(unit(queries) @ unit(base).T, 9) + 0.0
    want = {f"q{i}": [(int(j), s[j]) for j in np.lexsort((np.arange(600), -s))[:4]] for i, s in enumerate(similar)}
    assert got == want
    assert [i for i, _ in got["q0"]] == [7, 100, 101, 102] and [i for i, _ in got["q2"]] == [0, 1, 2, 3]


def test_rows_are_ranked_only_until_there_is_a_bar_to_reach(monkeypatch):
    rng = np.random.default_rng(11)
    rows, queries = (unit_rows(rng.standard_normal((n, 16))) for n in (6000, 50))
    rows[4000:4040] = unit_rows(queries[:1] + rng.standard_normal((40, 16)) * 1e-5)  # closer together than single precision can tell
    ranked, partition = [], np.partition
    monkeypatch.setattr(np, "partition", lambda *a, **b: ranked.append(1) or partition(*a, **b))
    best = nearest._Best(queries, 3)
    for start in range(0, len(rows), 300):
        best.add(np.arange(start, start + 300), rows[start:start + 300])
    want = np.argsort(-(queries[:, None] * rows[None]).sum(axis=2), axis=1, kind="stable")[:, :3]
    assert np.array_equal(best.ids.reshape(-1, 3), want)
    assert len(ranked) <= 3


def test_neighbours_in_small_tables(spark):
    one = spark.createDataFrame([(1, [1.0, 0.0])], "id bigint, embedding array<float>")
    none = one.where("id = 0")
    asked = one.withColumnRenamed("id", "q")
    assert [tuple(r) for r in nearest_rows(asked, one, "q", "id").collect()] == [(1, 1, 1, 1.0)]
    assert nearest_rows(asked, none, "q", "id").count() == nearest_rows(asked.where("q = 0"), one, "q", "id").count() == 0


def test_nearest_training_images_match_sql(spark, root01):
    assert_matches_sql(curation.nearest_training_images(spark, root01), root01, curation.NEAREST_TRAINING_IMAGES_SQL)


def test_images_listed_twice_count_once_and_no_vector_is_grouped(spark, tmp_path):
    rows = [(3, [1.0]), (2, [2.0]), (5, [3.0]), (4, None), (None, [4.0]), (7, [5.0])]
    spark.createDataFrame(rows, "sample_id long, embedding array<float>").write.parquet(f"{tmp_path}/vectors")
    paths = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, None), (7, "b"), (None, "b")], "sample_id long, train_path string")
    first = curation.first_of_each_path(spark.read.parquet(f"{tmp_path}/vectors"), paths)
    assert {(r.sample_id, r.train_path) for r in first.collect()} == {(2, "a"), (5, None), (4, None), (7, "b")}
    plan = first._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "embedding" not in plan[plan.index("Aggregate"):plan.rindex("Relation")]


def test_gaps_match_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    sides = {"mixed": (rng.integers(0, 9, 300), rng.integers(2, 12, 70)), "equal": ([1, 2, 2], [2, 1, 2, 1, 2, 2]),
             "apart": ([1, 2], [3]), "one side": ([4], [])}
    rows = [(name, side == 0, float(x)) for name, both in sides.items() for side in (0, 1) for x in both[side]]
    got = {r.name: r for r in distribution_gaps(spark.createDataFrame(rows, "name string, a boolean, value double").repartition(5), "name", "a").collect()}
    for name, (a, b) in sides.items():
        assert (got[name].n_a, got[name].n_b) == (len(a), len(b))
        if len(b):
            gap = max(abs(np.mean(np.array(a) <= x) - np.mean(np.array(b) <= x)) for x in {*a, *b})
            assert got[name].max_gap == pytest.approx(gap) and got[name].mean_b == pytest.approx(np.mean(b))
    assert (got["one side"].mean_a, got["one side"].mean_b, got["one side"].max_gap) == (4.0, None, None)
