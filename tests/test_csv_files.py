"""CSV files of different layouts read by their headers."""
from skora.sources.manifests import import_manifests
from skora.sources.sinks import read_result_tree


def test_texts_survive(spark, tmp_path):
    texts = [" both ends ", "", 'say "hi"', "a,b", "back\\slash", 'end\\"', "two\nlines", "two\r\nlines", "Grüße", "\\N", "null"]
    rows = [(text, f"{i}\\p.png", i) for i, text in enumerate(texts)]
    written = spark.createDataFrame(rows, "class_name string, image_path string, target int")
    written.write.options(header="true", escape='"', quoteAll="true", ignoreLeadingWhiteSpace="false",
                          ignoreTrailingWhiteSpace="false").csv(str(tmp_path / "plain"))
    (tmp_path / "tree.csv").write_text("small_label,target,large_label,class_name,image_path\n5,99,,z,z.png\n")
    got = import_manifests(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[2]) == [(*r, None, None) for r in rows] + [("z", "z.png", 99, None, 5)]


def test_run_names_keep_their_characters(spark, tmp_path):
    runs = ["a", "A", "a ", "a+b", "50%", "x:y", "ü"]
    spark.createDataFrame([(r, 1, "p.png") for r in runs], "run_id string, target int, image_path string") \
        .write.partitionBy("run_id").option("header", "true").csv(str(tmp_path / "out"))
    assert sorted(r.run for r in read_result_tree(spark, str(tmp_path)).collect()) == sorted(runs)
