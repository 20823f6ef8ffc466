import collections

from pyspark.sql import functions as F

from skora.operators.lookup import spread_lookup


def test_rows_of_a_hot_key_spread_over_tasks(spark):
    """With broadcasts and merging of partitions off, no task gets a whole key."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(4000).select(F.col("id"), F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(1).alias("key"))
        table = spark.createDataFrame([(1, "hot"), (8, "cold")], "key long, name string")
        found = spread_lookup(rows, table, ["key"], ["id"]).withColumn("task", F.spark_partition_id()).collect()
        sizes = collections.Counter(r.task for r in found if r.key == 1)
        assert sizes.total() == 3000 and max(sizes.values()) < 1000
        assert [r.id for r in found if r.name == "cold"] == [8]
        assert spread_lookup(rows, table, ["key"], ["id"], "left").count() == 4000
        assert spread_lookup(rows, table, ["key"], ["id"], "left_anti").count() == 999
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
