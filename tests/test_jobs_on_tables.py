"""Jobs whose rows are partly open (which rows a seed picks), checked on the
sf0.01 tables for the properties that are fixed: quotas, balance,
permutations, repeatability and ranks."""

from collections import Counter

from table_checks import duck
from skora.operators import splits as split_ops
from skora.plans import curation, images, manifests, runs
from skora.tables import read_table


def test_random_samples_repeat_by_seed(spark, root01):
    a = sorted(map(tuple, manifests.random_samples(spark, root01, seed=7).collect()))
    b = sorted(map(tuple, manifests.random_samples(spark, root01, seed=7).collect()))
    c = sorted(map(tuple, manifests.random_samples(spark, root01, seed=8).collect()))
    assert a == b and a != c and [r[0] for r in a] == list(range(1, 11))


def test_extreme_samples_ranks(spark, root01):
    out = images.extreme_samples(spark, root01).collect()
    kinds = Counter(r.kind for r in out)
    assert kinds == {"largest": 1, "smallest": 4, "widest": 1}
    smallest = sorted((r for r in out if r.kind == "smallest"), key=lambda r: r.rank)
    assert [r.length for r in smallest] == sorted(r.length for r in smallest)


def test_early_stop_epochs_cover_every_run_and_fold(spark, root01):
    out = runs.early_stop_epochs(spark, root01).collect()
    keys = {(r.run_id, r.fold) for r in runs.best_epochs(spark, root01).collect()}
    assert {(r.run_id, r.fold) for r in out} == keys
    assert all(r.stop_epoch is None or r.best_epoch <= r.stop_epoch for r in out)


def test_decoded_images_are_whole_and_unique(spark, root001):
    out = images.decode_images(spark, root001).collect()
    assert len({r.sample_id for r in out}) == len(out) > 0
    assert all(r.channels == 3 and len(r.data) == r.height * r.width * 3 for r in out)
    feats = images.image_feature_table(spark, root001).where("height IS NOT NULL")
    manifest = images._manifest(spark, root001).select("sample_id", "image_path")
    assert {r.sample_id for r in manifest.join(feats, "image_path").collect()} == {r.sample_id for r in out}


def test_padded_images_are_square(spark, root001):
    sizes = {r.sample_id: (r.height, r.width) for r in images.decode_images(spark, root001).collect()}
    for r in images.pad_images(spark, root001).collect():
        assert r.height == r.width == max(sizes[r.sample_id])
        assert len(r.data) == r.height * r.width * 3


def test_model_inputs_have_the_tensor_shape(spark, root001):
    rows = images.preprocess_images(spark, root001).limit(20).collect()
    assert all(list(r.shape) == [3, 224, 224] and len(r.tensor) == 150528 for r in rows)


def test_images_are_preprocessed_by_many_tasks_however_small_their_files(spark, root001):
    assert images.preprocess_images(spark, root001).rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism


def test_cutmix_rows_report_box_and_area(spark, root001):
    for r in images.cutmix_images(spark, root001).drop("tensor").collect():
        assert 0.1 <= r["lambda"] <= 0.9
        assert 0 <= r.x0 <= r.x1 <= 224 and 0 <= r.y0 <= r.y1 <= 224
        assert abs(r.area - (1 - (r.x1 - r.x0) * (r.y1 - r.y0) / 224 ** 2)) < 1e-12


def test_approximate_pairs_are_exact_pairs(spark, root01):
    exact = {(r.id_a, r.id_b) for r in curation.similar_pairs(spark, root01).collect()}
    approx = {(r.id_a, r.id_b) for r in curation.near_duplicates_approx(spark, root01).collect()}
    assert approx <= exact and len(approx) >= 0.9 * len(exact)


def test_fold_leakage_lists_exactly_the_straddling_pairs(spark, root01):
    pairs = {(r.id_a, r.id_b) for r in curation.similar_pairs(spark, root01).collect()}
    # the folds of the embedding rows, as the k-fold head fit makes them
    emb = read_table(spark, root01, "sketch_embeddings")
    fold = {r.sample_id: r.fold for r in split_ops.stratified_kfold(emb, 5, 42).collect()}
    want = {p for p in pairs if fold[p[0]] != fold[p[1]]}
    got = {(r.id_a, r.id_b) for r in curation.fold_leakage(spark, root01).collect()}
    assert got == want and got


def test_curation_tables_agree_with_each_other(spark, root01, tmp_path):
    out = str(tmp_path / "curation")
    emb = read_table(spark, root01, "sketch_embeddings")
    tables = curation.curate(emb, out)
    pairs = {(r.id_a, r.id_b, r.target_a, r.target_b) for r in tables["pairs"].collect()}
    cross = {(r.id_a, r.id_b, r.target_a, r.target_b) for r in tables["cross_target_pairs"].collect()}
    assert cross == {p for p in pairs if p[2] != p[3]}
    survivors = {r.sample_id for r in tables["survivors"].collect()}
    dropped = {p[1] for p in pairs if p[2] == p[3]}
    ids = {r.sample_id for r in emb.select("sample_id").distinct().collect()}
    assert survivors == ids - dropped
    counts = {r.target: r.n for r in tables["survivor_counts"].collect()}
    assert sum(counts.values()) == len(survivors)


def test_approximate_profile_is_within_its_tolerances(spark, root01):
    approx = {r.column: r for r in manifests.profile_approx(spark, root01).collect()}
    train = read_table(spark, root01, "sketch_train")
    for column in ("target", "large_label", "small_label"):
        values = sorted(r[0] for r in train.select(column).collect() if r[0] is not None)
        n, a = len(values), approx[column]
        assert a.non_null == n and a.min == values[0] and a.max == values[-1]
        assert abs(a.distinct - len(set(values))) <= 0.05 * len(set(values))
        for q, got in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            below = sum(v < got for v in values)
            at_or_below = sum(v <= got for v in values)
            target_rank = q * (n - 1)
            assert below - 0.01 * n <= target_rank <= at_or_below + 0.01 * n
