"""Salted joins return exactly the rows of the plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from gondola.operators.skew import salted_join


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # Made-up rows: one key holds a third of the large side.
    large = spark.range(3000).select(
        F.col("id").alias("request_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("ean"),
    )
    small = spark.createDataFrame(
        [("hot", "a", 1.0), ("hot", "b", 2.0), ("k1", "a", 3.0), ("k7", None, 4.0), ("zz", "c", 5.0)],
        "ean string, chain string, p double",
    )
    plain = sorted(tuple(r) for r in large.join(small, "ean").collect())
    salted = sorted(tuple(r) for r in salted_join(large, small, ["ean"], ["request_id"], salts=7).collect())
    assert salted == plain and len(plain) == 2080


def test_broadcast_only_below_the_bound(spark):
    from gondola.operators.skew import broadcast_if_small

    big = spark.range(5000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    joined_small = big.join(broadcast_if_small(small, max_rows=100), "k")
    joined_big = big.join(broadcast_if_small(big.select("k"), max_rows=100), "k")
    assert "ResolvedHint (strategy=broadcast)" in joined_small._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in joined_big._jdf.queryExecution().analyzed().toString()
    assert joined_small.count() == 10 and joined_big.count() == 5000
