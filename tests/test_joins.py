"""The skew-aware join against a plain join, with one key holding a third of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starweave.operators.joins import broadcast_if_small, hot_keys, salted_join, skew_aware_join


def _rows(spark):
    hot = [("CF", i) for i in range(3000)]
    cold = [(f"C{i % 400:03d}", i) for i in range(6000)]
    odd = [(None, -1), ("ZZ", -2)]  # a null key and a key without a partner
    return spark.createDataFrame(hot + cold + odd, "k string, v long")


def _keyed(spark):
    return spark.createDataFrame([("CF", "walk-in")] + [(f"C{i:03d}", f"n{i}") for i in range(400)],
                                 "k string, name string")


def test_hot_keys_are_bounded_and_led_by_the_hot_key(spark):
    top = [r.k for r in hot_keys(_rows(spark), "k", 5).collect()]
    assert len(top) == 5 and top[0] == "CF"


def test_salted_join_equals_plain_join(spark):
    large, keyed = _rows(spark), _keyed(spark)
    for how in ("inner", "left"):
        got = skew_aware_join(large, keyed, "k", how=how, limit=8, salts=7)
        expected = large.join(keyed, "k", how)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hot_rows_spread_over_salts(spark):
    large, keyed = _rows(spark), _keyed(spark)
    # Force a shuffled join, as on data too large to broadcast.
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(large, keyed, "k", hot_keys(large, "k", 4), salts=8)
        parts = joined.where(F.col("k") == "CF").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts > 1


def test_broadcast_only_below_the_row_bound(spark):
    df = _keyed(spark)
    assert broadcast_if_small(df, max_rows=10) is df


def test_dimension_join_takes_either_path_with_the_same_rows(spark):
    from starweave.operators.joins import join_dimension
    large, keyed = _rows(spark), _keyed(spark)
    expected = large.join(keyed, "k", "left")
    for bound in (10, 10_000):
        got = join_dimension(large, keyed, "k", "left", max_rows=bound)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_measured_size_counts_text_bytes(spark):
    from starweave.operators.joins import measured_size
    df = spark.createDataFrame([("ab", 1), ("ñ", 2), (None, 3)], "s string, n int")
    assert measured_size(df) == (3, (2 + 4) + (2 + 4) + (0 + 4))


def test_a_hot_key_gets_as_many_tasks_as_its_rows_need(spark, monkeypatch):
    monkeypatch.setattr("starweave.operators.joins.ROWS_PER_SALT", 100)
    large = spark.range(1000).selectExpr("id", "if(id < 750, 1, id) AS k")
    hot = hot_keys(large, "k", 3)
    assert {r.k: r._sw_salts for r in hot.collect()}[1] == 8
    keyed = spark.range(1000).selectExpr("id AS k", "id * 2 AS v")
    assert salted_join(large, keyed, "k", hot).where("v = 2 * k").count() == 1000
