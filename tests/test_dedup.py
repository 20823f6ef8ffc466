"""Near-duplicate search: the blocked join against brute force, the removal
rule, the summary and the approximate mode."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def circle(spark):
    """Eight unit vectors at the given angles (degrees) with their labels."""
    angles = [0, 10, 20, 90, 95, 180, 200, 190]
    labels = [0, 0, 0, 1, 2, 1, 1, 1]
    rows = [(i, lab, [math.cos(math.radians(a)), math.sin(math.radians(a))])
            for i, (a, lab) in enumerate(zip(angles, labels))]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(rows, threshold, same_label=False):
    ids = np.array([r[0] for r in rows])
    labels = [r[1] for r in rows]
    mat = np.array([r[2] for r in rows], dtype=np.float64)
    norms = np.linalg.norm(mat, axis=1)
    out = set()
    for i in range(len(rows)):
        for j in range(len(rows)):
            if ids[i] >= ids[j] or norms[i] == 0 or norms[j] == 0:
                continue
            if same_label and (labels[i] is None or labels[i] != labels[j]):
                continue
            if mat[i] @ mat[j] / (norms[i] * norms[j]) > threshold:
                out.add((int(ids[i]), int(ids[j])))
    return out


def made_up_rows(n=240, dim=8, seed=3):
    """Random vectors with planted copies, chains, a zero vector, a null
    label and a repeated id; made up for the test."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((n, dim))
    rows = []
    for i in range(n):
        vec = base[i]
        if i % 7 == 1:
            vec = base[i - 1] + 0.02 * rng.standard_normal(dim)
        rows.append((i, int(i % 5) if i % 31 else None, [float(x) for x in vec]))
    rows.append((n, 1, [0.0] * dim))
    rows.append((n + 1, 1, [0.0] * dim))
    rows.append((5, int(5 % 5), [float(x) for x in base[5]]))
    return rows


def test_normalized_vectors_have_unit_length(spark):
    from skora.plans.curation import normalize_vectors
    df = spark.createDataFrame([(1, 0, [3.0, 4.0]), (2, 0, [0.0, 0.0])], SCHEMA)
    got = {r.sample_id: (r.embedding, r.norm) for r in normalize_vectors(df).collect()}
    assert got[1][1] == pytest.approx(5.0)
    assert got[1][0] == pytest.approx([0.6, 0.8])
    assert got[2][0] == [0.0, 0.0]
    assert df.select(F.lit(1)).count() == 2
