"""The bitmap of shared prefixes reaches the driver as such, not as rows."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import repeats


def test_driver_holds_only_the_bitmap(spark):
    n, bits = 200_000, 1 << 22
    shared = spark.range(n).select(F.xxhash64("id").alias("prefix"))
    at = shared.toPandas()["prefix"].to_numpy().view(np.uint64) & np.uint64(bits - 1)
    expected = np.zeros(bits, dtype=bool)
    expected[at] = True
    arrow = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(arrow)
    spark.conf.set(arrow, "false")  # the default of a plain session
    tracemalloc.start()
    try:
        found = repeats._bit_filter(shared, bits)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(arrow, before)
    assert (np.unpackbits(found.view(np.uint8), bitorder="little").astype(bool) == expected).all()
    assert peak < 16 * bits // 8
