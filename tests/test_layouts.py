"""Readers take every valid layout: columns in any order, tables as folders."""

import os

from skora.plans import streams
from skora.sources.manifests import read_manifest
from skora.sources.sinks import read_result_tree


def test_manifest_columns_match_by_name(spark, tmp_path):
    (tmp_path / "m.csv").write_text("class_name,image_path,target\nn01,n01/s_1.png,3\nn02,n02/s_2.png,x\n")
    rows = read_manifest(spark, str(tmp_path / "m.csv")).collect()
    assert [(r.sample_id, r.class_name, r.image_path, r.target) for r in rows] == [
        (None, "n01", "n01/s_1.png", 3), (None, "n02", "n02/s_2.png", None)]


def test_result_files_with_other_columns_are_read(spark, tmp_path):
    for run, text in (("a", "image_path,target,pred,large_label\np.png,1,2,0\n"), ("b", "target,ID,image_path\n5,7,7.png\n"),
                      ("c", "epoch,loss\n1,0.5\n")):
        (tmp_path / run).mkdir()
        (tmp_path / run / "r.csv").write_text(text)
    rows = {r.run: (r.kind, r.image_path, r.target, r.pred, r.ID) for r in read_result_tree(spark, str(tmp_path)).collect()}
    assert rows == {"a": ("train", "p.png", 1, 2, None), "b": ("test", "7.png", None, 5, 7)}


def test_streams_read_a_table_stored_as_a_folder(spark, root001, tmp_path):
    steps = spark.read.parquet(os.path.join(root001, "run_steps.parquet"))
    steps.repartition(3).write.parquet(str(tmp_path / "run_steps.parquet"))
    folder = streams.stream_run_monitor(spark, str(tmp_path)).count()
    assert folder == streams.stream_run_monitor(spark, root001).count() > 0
