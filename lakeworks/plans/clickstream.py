"""Clickstream analytics over ``web_events``: revenue, purchase events,
device filters, per-user pivots, geography roll-ups, sampling and daily
reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

# Money is summed as DECIMAL so totals do not depend on the order in which
# partial sums from different partitions are combined.
MONEY = "decimal(38,10)"


def revenue_by_source(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Top ``top`` traffic sources by total purchase revenue, with the mean
    revenue per purchase event, both rounded half up to cents.

    Plan: pruned scan of (traffic_source, ecommerce.purchase_revenue_in_usd)
    with an IS NOT NULL filter, hash aggregate with map-side partials (a
    handful of groups, so skew on one source costs nothing), then a
    TakeOrderedAndProject top-k: no global sort of the data.
    """
    events = read_table(spark, data_dir, "web_events")
    revenue = F.col("ecommerce.purchase_revenue_in_usd")
    per_source = (
        events.where(revenue.isNotNull())
        .select("traffic_source", revenue.cast(MONEY).alias("revenue"))
        .groupBy("traffic_source")
        .agg(F.sum("revenue").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    return (
        per_source.orderBy(F.col("total").desc(), F.col("traffic_source").asc_nulls_last())
        .limit(top)
        .select(
            "traffic_source",
            F.round("total", 2).cast("double").alias("total_rev"),
            F.round(F.col("total") / F.col("n"), 2).cast("double").alias("avg_rev"),
        )
    )


REVENUE_BY_SOURCE_SQL = """
SELECT traffic_source,
       CAST(ROUND(total, 2) AS DOUBLE) AS total_rev,
       CAST(ROUND(total / n, 2) AS DOUBLE) AS avg_rev
FROM (
  SELECT traffic_source,
         SUM(CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(38,10))) AS total,
         COUNT(*) AS n
  FROM web_events
  WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
  GROUP BY traffic_source
)
ORDER BY total DESC, traffic_source ASC NULLS LAST
LIMIT 3
"""


# The tracked event names, in the column order of the per-user pivot.
EVENT_NAMES = [
    "home", "browse", "search", "product_view", "add_item", "remove_item", "cart", "checkout",
    "shipping_info", "payment_info", "finalize", "promo_view", "email_click", "register", "login",
    "logout", "wishlist_add", "review", "compare", "size_guide", "store_locator", "help_center",
    "support_chat",
]


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that carry purchase revenue, with the nested revenue lifted to
    a top-level column. A narrow, pushed-down scan; no shuffle."""
    events = read_table(spark, data_dir, "web_events")
    revenue = F.col("ecommerce.purchase_revenue_in_usd")
    return events.where(revenue.isNotNull()).select(
        "user_id", "event_name", "event_timestamp", revenue.alias("revenue")
    )


PURCHASE_EVENTS_SQL = """
SELECT user_id, event_name, event_timestamp, ecommerce.purchase_revenue_in_usd AS revenue
FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
"""


def device_events(spark: SparkSession, data_dir: str, device: str = "macOS") -> DataFrame:
    """Events from one device type, newest first. The equality filter is
    pushed into the Parquet scan; the sort is a range-partitioned global sort."""
    events = read_table(spark, data_dir, "web_events")
    return (
        events.where(F.col("device") == F.lit(device))
        .select(
            "user_id",
            "event_name",
            "event_timestamp",
            F.timestamp_micros("event_timestamp").alias("event_time"),
        )
        .orderBy(F.col("event_timestamp").desc())
    )


DEVICE_EVENTS_SQL = """
SELECT user_id, event_name, event_timestamp, make_timestamp(event_timestamp) AS event_time
FROM web_events WHERE device = 'macOS'
ORDER BY event_timestamp DESC
"""


def event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with a count per event name (NULL when the user never
    had it). The pivot values are given, so Spark needs no extra job to find
    them, and the count is aggregated map-side per (user, name) first, which
    absorbs a hot user before the shuffle."""
    events = read_table(spark, data_dir, "web_events")
    return events.groupBy("user_id").pivot("event_name", EVENT_NAMES).count()


EVENT_TYPE_PIVOT_SQL = (
    "SELECT user_id, "
    + ", ".join(
        f"CAST(NULLIF(COUNT(*) FILTER (WHERE event_name = '{n}'), 0) AS BIGINT) AS {n}" for n in EVENT_NAMES
    )
    + " FROM web_events GROUP BY user_id"
)


def revenue_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts, purchase revenue and mean item quantity per state and
    city; null geography forms its own group."""
    events = read_table(spark, data_dir, "web_events")
    revenue = F.col("ecommerce.purchase_revenue_in_usd")
    return (
        events.select(
            F.col("geo.state").alias("state"),
            F.col("geo.city").alias("city"),
            revenue.cast(MONEY).alias("revenue"),
            F.col("ecommerce.total_item_quantity").alias("quantity"),
        )
        .groupBy("state", "city")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("revenue").alias("purchases"),
            F.sum("revenue").cast("double").alias("total_revenue"),
            F.avg("quantity").alias("avg_quantity"),
        )
    )


REVENUE_BY_GEO_SQL = """
SELECT geo.state AS state, geo.city AS city, COUNT(*) AS events,
       COUNT(ecommerce.purchase_revenue_in_usd) AS purchases,
       CAST(SUM(CAST(ecommerce.purchase_revenue_in_usd AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       AVG(ecommerce.total_item_quantity) AS avg_quantity
FROM web_events GROUP BY geo.state, geo.city
"""


def daily_unique_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day with HyperLogLog++ sketches:
    each task builds a fixed-size sketch per day and only sketches are
    shuffled, so memory does not grow with the number of users."""
    events = read_table(spark, data_dir, "web_events")
    return (
        events.select(F.to_date(F.timestamp_micros("event_timestamp")).alias("event_date"), "user_id")
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


DAILY_UNIQUE_USERS_EXACT_SQL = """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_date, COUNT(DISTINCT user_id) AS approx_users
FROM web_events GROUP BY 1
"""


def event_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of event rows: each row, repeats included, is kept
    independently with probability ``fraction``. The draw hashes the row's
    place in its file with the seed, so the same files, fraction and seed give
    the same rows however the scan is split; nothing is shuffled."""
    events = read_table(spark, data_dir, "web_events")
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 30))
    return events.where(draw < fraction * (1 << 30))
