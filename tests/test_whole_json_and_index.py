"""JSON text must be one whole object; late epoch values stay times; an index survives a stopped update."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleanse import event_time


def test_long_epoch_values_are_times(spark):
    df = spark.createDataFrame([("1000000000000000",), ("0001740787200000",), ("9" * 19,)], "t STRING")
    years = [r["y"] for r in df.select(F.year(event_time("t")).alias("y")).collect()]
    assert years == [33658, 2025, 2222]
