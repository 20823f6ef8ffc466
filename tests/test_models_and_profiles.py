"""Head fitting on separable features, and the profile, histogram, density
and box statistics on small tables with known answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skora.operators import profile


def separable(spark, n_per_class=40, classes=4, dim=6, seed=1):
    """Made-up features whose class is the coordinate lifted by 4."""
    rng = np.random.default_rng(seed)
    rows, i = [], 0
    for c in range(classes):
        for _ in range(n_per_class):
            v = rng.standard_normal(dim) * 0.3
            v[c] += 4.0
            rows.append((i, c, c // 2, [float(x) for x in v]))
            i += 1
    return spark.createDataFrame(rows, "sample_id bigint, target int, group_label int, embedding array<float>")


def long_values(spark, values, column="v"):
    rows = [(i, column, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, column string, value double")


def test_box_stats_worked_example(spark):
    r = profile.box_stats(long_values(spark, [1, 2, 3, 4, 5, 6, 7, 100, None]), ["column"], "id").collect()[0]
    assert (r.q1, r.median, r.q3) == pytest.approx((2.75, 4.5, 6.25))
    assert (r.low, r.high, r.outliers) == (1.0, 7.0, 1)


def test_histogram_bins_close_the_last_bin(spark):
    out = profile.histogram(long_values(spark, [0, 1, 2, 3, 10]), bins=5).orderBy("bin").collect()
    assert [r.n for r in out] == [2, 2, 0, 0, 1]
    assert out[0].lo == 0 and out[-1].hi == 10


def test_histogram_of_a_constant_column_is_one_bin(spark):
    out = profile.histogram(long_values(spark, [3, 3, 3]), bins=30).collect()
    assert [(r.bin, r.n) for r in out] == [(0, 3)]


def test_density_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 5.0]
    out = profile.density(long_values(spark, values), points=11).orderBy("point").collect()
    n, s = len(values), float(np.std(values, ddof=1))
    b = s * n ** -0.2
    for r in out:
        want = sum(math.exp(-0.5 * ((r.x - v) / b) ** 2) for v in values) / (n * b * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want, rel=1e-9)
    assert out[0].x == pytest.approx(1 - 3 * b)


def test_profile_table_exact_quartiles_and_top_value(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "a", 3.0), (4, None, 4.0), (5, "c", None)],
                               "id bigint, name string, x double")
    out = {r.column: r for r in profile.profile_table(df, "id").collect()}
    assert (out["name"].non_null, out["name"].distinct, out["name"].top, out["name"].freq) == (4, 3, "a", 2)
    assert (out["x"].q25, out["x"].q50, out["x"].q75) == pytest.approx((1.75, 2.5, 3.25))
    assert out["x"].rows == 5 and out["x"].std == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_profile_approx_is_close(spark):
    df = spark.range(0, 1001).withColumn("x", F.col("id").cast("double"))
    r = profile.profile_approx(df, ["x"]).collect()[0]
    assert r.rows == 1001 and r.min == 0 and r.max == 1000
    assert abs(r.q50 - 500) <= 2 and abs(r.distinct - 1001) < 60


def test_refined_quantiles_match_sorted_values(spark):
    rng = np.random.default_rng(4)
    columns = {"a": rng.normal(size=3000) * 10.0 ** rng.integers(-200, 200, 3000), "b": rng.integers(-5, 5, 3000).astype(float),
               "c": np.concatenate([[-np.inf, np.inf, -0.0, 0.0], rng.random(2996)])}
    rows = [tuple(map(float, r)) for r in zip(*columns.values())] + [(None, 3.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    columns["b"] = np.append(columns["b"], 3.0)
    found = profile.quantiles_by_refinement(df, {c: len(v) for c, v in columns.items()}, (0.25, 0.5, 0.9))
    for name, values in columns.items():
        assert found[name] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.9]), rel=1e-12)


def test_density_sends_one_vector_per_task(spark):
    df = long_values(spark, [1.0, 2.0, 4.0])
    assert "Generate" not in profile.density(df)._jdf.queryExecution().optimizedPlan().toString()
