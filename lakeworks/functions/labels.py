"""Sale labels as a SQL function, a row-at-a-time Python UDF and a pandas UDF.

The SQL function is the one the jobs use: it is inlined by the optimizer
and runs inside generated code. The Python variants exist for callers that
need Python logic; they produce the same text."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALE_LABEL_FUNCTION = "sale_announcement"


def register_sale_label(spark: SparkSession) -> str:
    """``sale_announcement(item_name, price)``: the name, ' on sale: $' and
    80 percent of the price rounded half up to a whole number. Null input
    gives null."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SALE_LABEL_FUNCTION}(item_name STRING, price DOUBLE) "
        "RETURNS STRING RETURN concat(item_name, ' on sale: $', CAST(CAST(round(price * 0.8) AS BIGINT) AS STRING))"
    )
    return SALE_LABEL_FUNCTION


def _label(name, price):
    if name is None or price is None or (isinstance(price, float) and math.isnan(price)):
        return None
    scaled = float(price) * 0.8
    whole = math.floor(abs(scaled) + 0.5) * (1 if scaled >= 0 else -1)
    return f"{name} on sale: ${int(whole)}"


sale_label_udf = F.udf(_label, T.StringType())


@F.pandas_udf(T.StringType())
def sale_label_pandas(name: pd.Series, price: pd.Series) -> pd.Series:
    return pd.Series([_label(n, p) for n, p in zip(name, price)], dtype="object")


def register_python_sale_label(spark: SparkSession, name: str = "sale_label_py") -> str:
    """Register the row-at-a-time Python label for use from SQL."""
    spark.udf.register(name, _label, T.StringType())
    return name
