"""The aggregations over the image feature table (histograms, densities,
class means, box statistics, extreme files, the feature join) compared with
their DuckDB SQL over the same feature rows at sf0.01."""

import pytest

from table_checks import duck, rows_of, sql_rows
from skora.plans import images

CASES = {
    "histogram": (images.histogram, images.HISTOGRAM_SQL),
    "density": (images.density, images.DENSITY_SQL),
    "class_means": (images.class_means, images.CLASS_MEANS_SQL),
    "class_box_stats": (images.class_box_stats, images.CLASS_BOX_STATS_SQL),
    "attach_features": (images.attach_features, images.ATTACH_FEATURES_SQL),
    "extreme_samples": (images.extreme_samples, images.EXTREME_SAMPLES_SQL),
}


@pytest.fixture(scope="module")
def features_db(spark, root01):
    con = duck(root01)
    feats = images.image_feature_table(spark, root01).toPandas()
    con.register("image_features", feats)
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_image_aggregate_matches_sql(spark, root01, features_db, name):
    job, sql = CASES[name]
    df = job(spark, root01)
    got = rows_of(df, places=6)
    want = sql_rows(features_db, sql, df.columns, places=6)
    assert len(got) == len(want)
    assert got == want


def test_feature_table_nulls_for_broken_files(spark, root01):
    feats = images.image_feature_table(spark, root01)
    broken = feats.where("height IS NULL").collect()
    assert broken, "the store holds empty and truncated files"
    assert all(r.mode is None and r.size is None and r.mean_red is None for r in broken)
    assert feats.select("path").distinct().count() == feats.count()
