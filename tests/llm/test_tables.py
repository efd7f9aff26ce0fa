from pyspark.sql import functions as F

from coinpulse.llm.tables import first_by_hash


def test_a_sample_is_the_smallest_hashes(spark):
    rows, order = spark.range(20_000), F.xxhash64("id")
    expected = [r.id for r in rows.orderBy(order).limit(500).collect()]
    assert [r.id for r in first_by_hash(rows, order, 500).collect()] == expected
    assert first_by_hash(rows.limit(30), order, 500).count() == 30 and first_by_hash(rows.limit(0), order, 5).count() == 0
