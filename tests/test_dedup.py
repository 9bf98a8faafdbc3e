"""The latest row of every key, with few rows moved."""

from pyspark.sql import functions as F

from stresslens.operators import dedup


def _deliveries(spark):
    """Made-up rows in 4 partitions: 400 keys, of which k7 comes again with a newer value and k9 as an exact copy."""
    rows = [(f"k{i}", 1, i) for i in range(400)] + [("k7", 2, -7), ("k9", 1, 9), (None, 1, 0), (None, 2, 1)]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "key string, at int, value int")


EXPECTED = {f"k{i}": i for i in range(400)} | {"k7": -7, None: 1}


def test_rows_of_single_keys_are_not_moved(spark):
    placed = _deliveries(spark).withColumn("before", F.spark_partition_id())
    out = dedup.latest_per_key(placed, "key", "at").withColumn("after", F.spark_partition_id()).collect()
    assert len(out) == len(EXPECTED) and {r.key: r.value for r in out} == EXPECTED
    assert all(r.before == r.after for r in out if r.key not in ("k7", "k9", None))


def test_keys_that_share_a_mark_are_kept_apart(spark, monkeypatch):
    monkeypatch.setattr(dedup, "MARK_BITS", 64)
    out = dedup.latest_per_key(_deliveries(spark), "key", "at").collect()
    assert len(out) == len(EXPECTED) and {r.key: r.value for r in out} == EXPECTED


def test_counting_keys_is_spread_over_all_shuffle_partitions(spark):
    repeated = dedup.repeated_hashes(spark.range(4000).selectExpr("id % 2000 AS key"), "key")
    places = {row[0] for row in repeated.select(F.spark_partition_id()).collect()}
    assert repeated.count() == 2000 and len(places) == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
