"""Physical plans: filters reach the Parquet scan, listing jobs never read
the image bytes, and no job plans a cartesian product."""

import re

import pytest

from skora.plans import curation, images, manifests, runs


def scans(df):
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan, re.findall(r"FileScan parquet \[([^\]]*)\].*?Location: [^\[]*\[([^\]]*)\]", plan)


def test_class_filter_is_pushed_to_the_scan(spark, root01):
    plan, _ = scans(manifests.select_samples(spark, root01))
    assert "PushedFilters: [In(target" in plan


@pytest.mark.parametrize("job", [images.scan_image_store, images.normalize_paths])
def test_listing_jobs_read_no_image_bytes(spark, root01, job):
    _, found = scans(job(spark, root01))
    store = [cols for cols, where in found if "sketch_files" in where]
    assert store and all("content" not in cols for cols in store)


def test_run_comparison_reads_only_the_columns_it_needs(spark, root01):
    _, found = scans(runs.run_agreement(spark, root01))
    assert all(set(c.split("#")[0] for c in cols.split(",")) <= {"run_id", "image_path", "target", "acc"}
               for cols, _ in found)


@pytest.mark.parametrize("job", [curation.similar_pairs, images.image_store_audit,
                                 runs.compare_with_scored_runs])
def test_no_cartesian_product(spark, root01, job):
    plan, _ = scans(job(spark, root01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
