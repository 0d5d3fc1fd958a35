from pyspark.sql import functions as F

from martlet.operators.ranking import add_positions


def test_positions_are_exact_over_several_partitions(spark):
    n = 3_000_000  # more rows than the sample that sets the borders of the ranges reads
    rows = spark.range(0, n, 1, 4).withColumn("value", F.pmod(F.xxhash64("id"), F.lit(1000)))
    placed = add_positions(rows, [F.col("value"), F.col("id")])
    found = placed.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (n, n, 1, n)
