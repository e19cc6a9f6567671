"""What the shop can expect: sales of the next weeks and buyers who come back."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.retail import product_sales
from lakeworks.sources.tables import read_table

WEEKS = 4
#: After this many days, a day's sales count half as much.
HALF_LIFE = 28


def demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Units of every product that will probably be sold in each of the four weeks
    after ``as_of`` (default: the day of the latest sale).

    The forecast is the product's mean over all days so far, in which recent days
    weigh more. One week alone would be a poor guide, since single products sell
    in small numbers."""
    sales = product_sales(spark, data_dir).select("item_id", F.to_date("at").alias("day"), "units").where("day is not null")
    if as_of is not None:
        sales = sales.where(F.col("day") <= F.lit(as_of))
    first, last = sales.agg(F.min("day"), F.max("day")).first()
    as_of = as_of or last
    days = (as_of - first).days + 1 if first else 1
    fade = 0.5 ** (1 / HALF_LIFE)
    total_weight = (1 - fade**days) / (1 - fade)
    today = F.lit(as_of).cast("date")
    weighted = sales.groupBy("item_id", "day").agg(F.sum("units").alias("units")).groupBy("item_id").agg(
        F.sum(F.col("units") * F.pow(F.lit(fade), F.date_diff(today, "day"))).alias("weighted")
    )
    products = read_table(spark, data_dir, "products").select("item_id")
    expected = F.greatest(F.lit(0.0), F.coalesce(F.col("weighted"), F.lit(0.0)) * (7 / total_weight))
    return (
        weighted.join(products, "item_id", "right")
        .select("item_id", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week"), expected.alias("expected_units"))
        .select("item_id", "week", F.date_add(today, 7 * F.col("week") - 6).alias("week_start"), "expected_units")
    )


MONTH = 30 * 86_400 * 1_000_000  # 30 days in microseconds


def _buyers(purchases: DataFrame, until: int) -> DataFrame:
    """Purchases of each buyer up to a time, and whether one more follows within 30 days."""
    before = F.col("at") <= until
    return purchases.where(F.col("at") <= until + MONTH).groupBy("email").agg(
        F.count_if(before).alias("purchases"), F.max(F.when(before, F.col("at"))).alias("last"), F.max((~before).cast("int")).alias("again")
    ).where("purchases > 0")


def repeat_purchase_scores(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """For every buyer, the chance of another purchase in the 30 days after ``as_of``
    (UTC; default: the time of the latest purchase).

    A logistic regression learns from the 30 days before ``as_of`` how the chance
    grows with the number of purchases. It never falls with that number, so buyers
    are ranked by it. Training rows are counts per number of purchases, so the fit
    stays small for any number of buyers."""
    purchases = (
        read_table(spark, data_dir, "purchases").where("email is not null and transaction_timestamp is not null")
        .select("email", F.col("transaction_timestamp").alias("at"))
    )
    if as_of is None:
        until = purchases.agg(F.max("at")).first()[0] or 0
    else:
        since = as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        until = since // dt.timedelta(microseconds=1)
    known = purchases.where(F.col("at") <= until)
    past = _buyers(known, until - MONTH).groupBy("purchases", "again").agg(F.count("*").alias("buyers"))
    # one buyer of each kind to start from, so that few or one-sided data give no extreme chances
    prior = spark.createDataFrame([(1, 0, 1), (1, 1, 1), (2, 0, 1), (2, 1, 1)], "purchases long, again int, buyers long")
    rows = past.unionByName(prior).select(F.ln("purchases").alias("size"), F.col("again").cast("double").alias("label"), F.col("buyers").cast("double").alias("weight"))
    rising = Matrices.dense(1, 1, [1e-3])
    model = LogisticRegression(weightCol="weight", lowerBoundsOnCoefficients=rising).fit(VectorAssembler(inputCols=["size"], outputCol="features").transform(rows))
    score = F.lit(float(model.intercept)) + float(model.coefficients[0]) * F.ln("purchases")
    return _buyers(known, until).select("email", "purchases", F.timestamp_micros("last").alias("last_purchase"), (1 / (1 + F.exp(-score))).alias("probability"))
