"""Functions callable by name from SQL: the dimension cleaner, mean without maximum, subtotal levels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

from tidemark.operators.metrics import ALL

NORMALIZE_DIMENSION_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION normalize_dimension(s STRING, reject_comma BOOLEAN)
RETURNS STRING
RETURN CASE WHEN s IS NULL OR lower(s) IN ('', '-', 'null') OR (reject_comma AND contains(s, ','))
            THEN 'other' ELSE s END
"""

# Whole number after trimming spaces, as bigint; NULL otherwise. Usable inside SQL text.
WHOLE_NUMBER_DDL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION whole_number(s STRING)
RETURNS BIGINT
RETURN CASE WHEN trim(s) RLIKE '\\A[+-]?[0-9]+\\z' THEN try_cast(trim(s) AS BIGINT) END
"""


def register_normalize_dimension(spark: SparkSession) -> None:
    """``normalize_dimension(s, reject_comma)``: a SQL function, inlined into the plan (no Python)."""
    spark.sql(NORMALIZE_DIMENSION_DDL)


def register_whole_number(spark: SparkSession) -> None:
    spark.sql(WHOLE_NUMBER_DDL)


def _mean_excluding_max(total: pd.Series, top: pd.Series, n: pd.Series) -> float | None:
    total, top, n = total[n > 0], top[n > 0], int(n.sum())
    return float(sum(map(int, total)) - int(top.max())) / (n - 1) if n >= 2 else None


def register_mean_excluding_max(spark: SparkSession) -> None:
    """``mean_excluding_max(total, top, n)`` as a SQL aggregate: merges the sum, maximum and count of parts of a group.

    Python aggregates get no partial aggregation, so each group reaches one task whole. An inner query that reduces
    a group to one row a part, such as a day, keeps that small. A part without values has ``n = 0`` and no NULLs.
    """
    spark.udf.register("mean_excluding_max", pandas_udf(_mean_excluding_max, "double"))


# Channel is broken out only under a concrete product; browser is free.
SUBTOTAL_LEVELS_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION subtotal_levels(product STRING, channel STRING, agent STRING)
RETURNS TABLE (product_id STRING, p2 STRING, browser STRING, grouping_id INT)
RETURN SELECT inline(array(
  named_struct('product_id', product, 'p2', channel, 'browser', agent, 'level', 0),
  named_struct('product_id', product, 'p2', channel, 'browser', '{ALL}', 'level', 1),
  named_struct('product_id', product, 'p2', '{ALL}', 'browser', agent, 'level', 2),
  named_struct('product_id', product, 'p2', '{ALL}', 'browser', '{ALL}', 'level', 3),
  named_struct('product_id', '{ALL}', 'p2', '{ALL}', 'browser', agent, 'level', 6),
  named_struct('product_id', '{ALL}', 'p2', '{ALL}', 'browser', '{ALL}', 'level', 7)))
"""


def register_subtotal_levels(spark: SparkSession) -> None:
    """``subtotal_levels(product, channel, browser)``: a row's six subtotal levels, for ``LATERAL`` use in SQL."""
    spark.sql(SUBTOTAL_LEVELS_DDL)
