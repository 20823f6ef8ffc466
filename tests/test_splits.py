"""Splits, positions, batch plans and mixing partners."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skora.operators import splits
from skora.operators.positions import with_group_rank, with_position


def labelled(spark, sizes):
    rows, i = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, label))
            i += 1
    return spark.createDataFrame(rows, "sample_id bigint, target int")


def test_holdout_quotas_worked_example(spark):
    df = labelled(spark, {0: 10, 1: 6, 2: 4, 3: 1})
    out = splits.stratified_holdout(df, 0.2, 42).collect()
    held = Counter(r.target for r in out if r.split == "valid")
    assert dict(held) == {0: 2, 1: 1, 2: 1}
    assert {r.target for r in out if r.rare} == {3}
    assert len(out) == 21


def test_holdout_total_is_ceiling_of_fraction(spark):
    df = labelled(spark, {c: 3 + (c % 4) for c in range(37)})
    n = df.count()
    out = splits.stratified_holdout(df, 0.2, 7).collect()
    assert sum(r.split == "valid" for r in out) == -(-n * 2 // 10)


def test_holdout_is_repeatable_and_seeded(spark):
    df = labelled(spark, {0: 50, 1: 30})
    a = {r.sample_id for r in splits.stratified_holdout(df, 0.2, 42).collect() if r.split == "valid"}
    b = {r.sample_id for r in splits.stratified_holdout(df.repartition(5), 0.2, 42).collect() if r.split == "valid"}
    c = {r.sample_id for r in splits.stratified_holdout(df, 0.2, 43).collect() if r.split == "valid"}
    assert a == b and a != c


def test_protect_rare_classes_appends_rare_rows_to_train(spark):
    df = labelled(spark, {0: 10, 1: 1, 2: 5})
    out = splits.protect_rare_classes(df, 0.2, 42).collect()
    assert len(out) == 16
    rare = [r for r in out if r.target == 1]
    assert len(rare) == 1 and rare[0].split == "train" and rare[0].rare


def test_kfold_worked_example(spark):
    df = labelled(spark, {0: 5, 1: 4, 2: 3})
    out = splits.stratified_kfold(df, 3, 42).collect()
    assert Counter(r.fold for r in out) == {0: 4, 1: 4, 2: 4}


@pytest.mark.parametrize("k", [2, 5])
def test_kfold_is_balanced_disjoint_and_complete(spark, k):
    sizes = {c: 1 + (c * 7) % 13 for c in range(25)}
    df = labelled(spark, sizes)
    out = splits.stratified_kfold(df.union(df), k, 42).collect()
    assert len(out) == sum(sizes.values())
    assert len({r.sample_id for r in out}) == len(out)
    overall = Counter(r.fold for r in out)
    assert max(overall.values()) - min(overall.values()) <= 1
    for label in sizes:
        per = Counter(r.fold for r in out if r.target == label)
        counts = [per.get(f, 0) for f in range(k)]
        assert max(counts) - min(counts) <= 1


def test_positions_follow_the_order_without_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    out = with_position(df, ["k", "id"], "pos", partitions=6).collect()
    by_pos = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(1000))
    assert [r.k for r in by_pos] == sorted(r.k for r in out)


def test_group_rank_on_a_hot_group(spark):
    """One group holds most rows; its ranks are still 0..n-1."""
    df = spark.range(0, 900).select(F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 3).alias("g"), "id")
    out = with_group_rank(df, ["g"], ["id"], "r").collect()
    for g in {r.g for r in out}:
        ranks = sorted(r.r for r in out if r.g == g)
        assert ranks == list(range(len(ranks)))


def test_batches_keep_the_short_last_batch(spark):
    df = spark.range(0, 150).withColumnRenamed("id", "sample_id")
    plan = splits.assign_batches(df, size=64, epochs=2, shuffle=True, seed=42).collect()
    for epoch in (0, 1):
        sizes = Counter(r.batch for r in plan if r.epoch == epoch)
        assert sorted(sizes.values()) == [22, 64, 64]
    order0 = [r.sample_id for r in sorted((r for r in plan if r.epoch == 0), key=lambda r: r.position)]
    order1 = [r.sample_id for r in sorted((r for r in plan if r.epoch == 1), key=lambda r: r.position)]
    assert order0 != order1 and sorted(order0) == list(range(150))


def test_batches_without_shuffle_keep_id_order(spark):
    df = spark.range(0, 70).withColumnRenamed("id", "sample_id")
    plan = splits.assign_batches(df, size=64, epochs=1, shuffle=False).collect()
    assert all(r.position == r.sample_id for r in plan)


def test_mix_pairs_counts_and_partners(spark):
    df = spark.range(0, 129).withColumnRenamed("id", "sample_id")
    labels = df.withColumn("target", (F.col("sample_id") % 3).cast("int"))
    batches = splits.assign_batches(df, size=64, epochs=1, shuffle=True).drop("epoch")
    pairs = splits.mix_pairs(batches, labels, size=64, ratio=0.2).collect()
    per_batch = Counter(r.batch for r in pairs)
    # 64-row batches get int(64 * 0.2) = 12 anchors; a batch of one row gets none
    assert dict(per_batch) == {0: 12, 1: 12}
    batch_of = {r.sample_id: r.batch for r in batches.collect()}
    for r in pairs:
        assert r.anchor_id != r.partner_id
        assert batch_of[r.anchor_id] == batch_of[r.partner_id] == r.batch
        assert r.target_a == r.anchor_id % 3 and r.target_b == r.partner_id % 3
    assert len({r.anchor_id for r in pairs}) == len(pairs)


def test_mix_pairs_are_drawn_per_epoch(spark):
    df = spark.range(0, 128).withColumnRenamed("id", "sample_id")
    labels = df.withColumn("target", F.lit(0))
    batches = splits.assign_batches(df, size=64, epochs=2, shuffle=True)
    pairs = splits.mix_pairs(batches, labels, size=64).collect()
    assert Counter((r.epoch, r.batch) for r in pairs) == {(0, 0): 12, (0, 1): 12, (1, 0): 12, (1, 1): 12}
    plan = {(r.epoch, r.sample_id): r.batch for r in batches.collect()}
    assert all(plan[(r.epoch, r.anchor_id)] == plan[(r.epoch, r.partner_id)] == r.batch for r in pairs)
