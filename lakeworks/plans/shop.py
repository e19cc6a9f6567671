"""Shop analytics over users, purchases, carts and the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.cleaning import dedupe_coalesce, null_profile, value_profile
from lakeworks.plans.clickstream import EVENT_TYPE_PIVOT_SQL, event_type_pivot
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

# Catalogue item ids: kind, tier and size codes, in the column order of the
# per-order quantity pivot (sizes within tiers, kinds within sizes).
KIND_CODES = ["TE", "BA", "LA", "HA"]
TIER_CODES = ["BAS", "CLA", "SUM"]
SIZE_CODES = ["S", "M", "L", "F"]
CATALOGUE_ITEM_IDS = [f"{k}_{t}_{s}" for t in TIER_CODES for s in SIZE_CODES for k in KIND_CODES]

# Product kinds, the last word of an item name.
PRODUCT_KINDS = ["Tent", "Backpack", "Lantern", "Hammock"]


def _buyer_emails(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("email").isNotNull()).select("email").distinct()


def user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known email marked converted when it appears among purchase
    emails. A full outer join on the exact email text, so buyer emails with
    no user appear with a null user id."""
    users = read_table(spark, data_dir, "web_users").select("user_id", "email").where("email is not null").distinct()
    buyers = _buyer_emails(read_table(spark, data_dir, "purchases")).withColumn("buyer", F.lit(True))
    return (
        users.join(buyers, "email", "full")
        .select("user_id", "email", F.coalesce("buyer", F.lit(False)).alias("converted"))
    )


USER_CONVERSION_SQL = """
WITH users AS (SELECT DISTINCT user_id, email FROM web_users),
     buyers AS (SELECT DISTINCT email FROM purchases WHERE email IS NOT NULL)
SELECT u.user_id, COALESCE(u.email, b.email) AS email, b.email IS NOT NULL AS converted
FROM users u FULL OUTER JOIN buyers b ON u.email = b.email
WHERE COALESCE(u.email, b.email) IS NOT NULL
"""


def user_carts(events: DataFrame) -> DataFrame:
    """Sorted distinct item ids per user over all events' items.

    ``collect_set`` is combined map-side, so even a crawler account holding
    a large share of the rows ships at most one small set per task; a set is
    bounded by the catalogue size, not by the number of events."""
    return (
        events.select("user_id", F.explode("items.item_id").alias("item_id"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("cart"))
        .where(F.size("cart") > 0)
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an email and a non-empty cart whose email never bought.

    Carts are aggregated before the join (one row per user), then joined to
    the non-converted (user, email) pairs: the join inputs are both one row
    per key, so skew in the event table never reaches the join."""
    users = (
        read_table(spark, data_dir, "web_users")
        .where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
        .select("user_id", "email")
        .distinct()
    )
    buyers = _buyer_emails(read_table(spark, data_dir, "purchases"))
    open_users = users.join(buyers, "email", "left_anti")
    carts = user_carts(read_table(spark, data_dir, "web_events"))
    return open_users.join(carts, "user_id").select("email", "user_id", "cart")


ABANDONED_CARTS_SQL = """
WITH users AS (SELECT DISTINCT user_id, email FROM web_users WHERE user_id IS NOT NULL AND email IS NOT NULL),
     open_users AS (SELECT * FROM users WHERE email NOT IN (SELECT email FROM purchases WHERE email IS NOT NULL)),
     lines AS (SELECT user_id, unnest(items).item_id AS item_id FROM web_events),
     carts AS (SELECT user_id, list_sort(list_distinct(list(item_id))) AS cart
               FROM lines WHERE item_id IS NOT NULL GROUP BY user_id)
SELECT o.email, o.user_id, c.cart FROM open_users o JOIN carts c ON o.user_id = c.user_id
"""


def abandoned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of abandoned carts containing each product."""
    carts = abandoned_carts(spark, data_dir)
    return (
        carts.select(F.explode("cart").alias("item_id"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("abandoned_count"))
    )


ABANDONED_ITEMS_SQL = f"""
WITH ac AS ({ABANDONED_CARTS_SQL})
SELECT item_id, COUNT(*) AS abandoned_count FROM (SELECT unnest(cart) AS item_id FROM ac) GROUP BY item_id
"""


def product_options(spark: SparkSession, data_dir: str, kind: str = "Tent") -> DataFrame:
    """For one product kind, the sorted size options each buyer email bought.
    The option is the second word of the item name."""
    purchases = read_table(spark, data_dir, "purchases")
    words = F.split(F.col("item.item_name"), " ")
    return (
        purchases.select("email", F.explode("items").alias("item"))
        .where(F.array_contains(words, kind))
        .groupBy("email")
        .agg(F.sort_array(F.collect_set(F.try_element_at(words, F.lit(2)))).alias("size_options"))
    )


PRODUCT_OPTIONS_SQL = """
WITH lines AS (SELECT email, string_split(unnest(items).item_name, ' ') AS words FROM purchases)
SELECT email, list_sort(list_distinct(list(words[2]) FILTER (WHERE len(words) >= 2))) AS size_options
FROM lines WHERE list_contains(words, 'Tent') GROUP BY email
"""


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated users with a readable first-touch date and time and the
    email domain. Deduplication keeps the greatest email and the latest
    update per (user, first touch)."""
    users = read_table(spark, data_dir, "web_users").where(F.col("user_id").isNotNull())
    deduped = dedupe_coalesce(users, ["user_id", "user_first_touch_timestamp"])
    first_touch = F.timestamp_micros("user_first_touch_timestamp")
    at = F.instr("email", "@")
    return deduped.select(
        "user_id",
        "user_first_touch_timestamp",
        "email",
        "updated",
        first_touch.alias("first_touch"),
        F.date_format(first_touch, "MMM d, yyyy").alias("first_touch_date"),
        F.date_format(first_touch, "HH:mm:ss").alias("first_touch_time"),
        F.when(at > 0, F.expr("substr(email, instr(email, '@') + 1)")).otherwise(F.lit("")).alias("email_domain"),
    ).withColumn("email_domain", F.when(F.col("email").isNull(), None).otherwise(F.col("email_domain")))


CLEAN_USERS_SQL = """
WITH d AS (SELECT user_id, user_first_touch_timestamp, MAX(email) AS email, MAX(updated) AS updated
           FROM web_users WHERE user_id IS NOT NULL GROUP BY user_id, user_first_touch_timestamp)
SELECT user_id, user_first_touch_timestamp, email, updated,
       make_timestamp(user_first_touch_timestamp) AS first_touch,
       strftime(make_timestamp(user_first_touch_timestamp), '%b %-d, %Y') AS first_touch_date,
       strftime(make_timestamp(user_first_touch_timestamp), '%H:%M:%S') AS first_touch_time,
       CASE WHEN email IS NULL THEN NULL WHEN position('@' IN email) > 0
            THEN substr(email, position('@' IN email) + 1) ELSE '' END AS email_domain
FROM d
"""


def user_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks on the deduplicated users: row and distinct counts, whether
    user ids are unique and whether each email belongs to one user.

    Both checks start from one stored (user, email) aggregate; the per-user and
    per-email results are single rows combined by a union and a final
    aggregate, so nothing is collected and no row pairs are formed."""
    users = clean_users(spark, data_dir)
    path = scratch_dir(spark, "user_emails")
    users.groupBy("user_id", "email").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    pairs = spark.read.parquet(path)
    per_user = (
        pairs.groupBy("user_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pairs"))
        .agg(
            F.sum("rows").alias("user_rows"),
            F.count(F.lit(1)).alias("distinct_users"),
            F.sum("pairs").alias("distinct_pairs"),
            (F.max("rows") <= 1).alias("ids_unique"),
        )
        .withColumn("email_one_user", F.lit(None).cast("boolean"))
    )
    per_email = (
        pairs.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("users"))
        .agg(F.coalesce(F.max("users") <= 1, F.lit(True)).alias("email_one_user"))
    )
    combined = per_user.unionByName(per_email, allowMissingColumns=True)
    return combined.agg(
        F.coalesce(F.max("user_rows"), F.lit(0)).cast("bigint").alias("user_rows"),
        F.coalesce(F.max("distinct_users"), F.lit(0)).cast("bigint").alias("distinct_users"),
        F.coalesce(F.max("distinct_pairs"), F.lit(0)).cast("bigint").alias("distinct_pairs"),
        F.coalesce(F.max("ids_unique"), F.lit(True)).alias("ids_unique"),
        F.max("email_one_user").alias("email_one_user"),
    )


USER_KEY_CHECKS_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL})
SELECT COUNT(*) AS user_rows, COUNT(DISTINCT user_id) AS distinct_users,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, email FROM u)) AS distinct_pairs,
       COUNT(*) = COUNT(DISTINCT user_id) AS ids_unique,
       COALESCE((SELECT MAX(c) <= 1 FROM (SELECT email, COUNT(DISTINCT user_id) c FROM u
                 WHERE email IS NOT NULL GROUP BY email)), TRUE) AS email_one_user
FROM u
"""


def web_users_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and null count of every column of the raw user export."""
    return null_profile(read_table(spark, data_dir, "web_users"))


WEB_USERS_NULL_PROFILE_SQL = """
SELECT * FROM (
  SELECT 'user_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(user_id) AS null_count FROM web_users
  UNION ALL SELECT 'user_first_touch_timestamp', COUNT(*), COUNT(*) - COUNT(user_first_touch_timestamp) FROM web_users
  UNION ALL SELECT 'email', COUNT(*), COUNT(*) - COUNT(email) FROM web_users
  UNION ALL SELECT 'updated', COUNT(*), COUNT(*) - COUNT(updated) FROM web_users)
"""


def product_sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with units sold and orders, plus sold ids missing from
    the catalogue. Sales are aggregated to one row per item before the full
    outer join, so both join sides are small."""
    purchases = read_table(spark, data_dir, "purchases")
    products = read_table(spark, data_dir, "products")
    sales = (
        purchases.select("order_id", F.explode("items").alias("item"))
        .select("order_id", F.col("item.item_id").alias("item_id"), F.col("item.quantity").alias("quantity"))
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("units_sold"), F.count_distinct("order_id").alias("orders"))
        .withColumn("sold", F.lit(True))
    )
    joined = products.join(sales, "item_id", "full")
    return joined.select(
        "item_id",
        "name",
        "price",
        F.when(F.col("sold").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("units_sold")).alias("units_sold"),
        F.when(F.col("sold").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("orders")).alias("orders"),
    )


PRODUCT_SALES_COVERAGE_SQL = """
WITH lines AS (SELECT order_id, unnest(items) AS it FROM purchases),
     sales AS (SELECT it.item_id AS item_id, SUM(it.quantity) AS units_sold, COUNT(DISTINCT order_id) AS orders
               FROM lines WHERE it.item_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(p.item_id, s.item_id) AS item_id, p.name, p.price,
       CAST(CASE WHEN s.item_id IS NULL THEN 0 ELSE s.units_sold END AS BIGINT) AS units_sold,
       CAST(CASE WHEN s.item_id IS NULL THEN 0 ELSE s.orders END AS BIGINT) AS orders
FROM products p FULL OUTER JOIN sales s ON p.item_id = s.item_id
"""


def purchase_revenue_summary(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max of purchase revenue
    and item quantity. One aggregate pass; quartiles come from mergeable
    quantile sketches (``percentile_approx``), so no sort of the column."""
    purchases = read_table(spark, data_dir, "purchases")
    cols = ["purchase_revenue_in_usd", "total_item_quantity"]
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"stddev_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    wide = purchases.agg(*aggs)
    stats = [("count", "count_{}"), ("mean", "mean_{}"), ("stddev", "stddev_{}"), ("min", "min_{}"),
             ("25%", "q_{}[0]"), ("50%", "q_{}[1]"), ("75%", "q_{}[2]"), ("max", "max_{}")]
    body = ", ".join(f"'{name}', {expr.format(0)}, {expr.format(1)}" for name, expr in stats)
    return wide.selectExpr(f"stack({len(stats)}, {body}) AS (statistic, {cols[0]}, {cols[1]})")


def coupon_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase, only the items bought with a coupon, order kept."""
    purchases = read_table(spark, data_dir, "purchases")
    kept = F.filter("items", lambda x: x["coupon"].isNotNull())
    return purchases.select("order_id", kept.alias("coupon_items")).where(F.size("coupon_items") > 0)


COUPON_ITEMS_SQL = """
SELECT order_id, coupon_items FROM (
  SELECT order_id, list_filter(items, lambda x: x.coupon IS NOT NULL) AS coupon_items FROM purchases)
WHERE len(coupon_items) > 0
"""


def order_kind_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase, whether it holds each product kind (last word of an
    item name). Higher-order ``exists`` keeps the work inside the row."""
    purchases = read_table(spark, data_dir, "purchases")

    def has(kind: str):
        return F.exists(
            "items",
            lambda x: F.coalesce(F.element_at(F.split(x["item_name"], " "), -1) == F.lit(kind), F.lit(False)),
        )

    return purchases.select("order_id", *[has(k).alias(f"has_{k.lower()}") for k in PRODUCT_KINDS])


ORDER_KIND_FLAGS_SQL = "SELECT order_id, " + ", ".join(
    f"CASE WHEN items IS NULL THEN NULL ELSE len(list_filter(items, lambda x: COALESCE(string_split(x.item_name, ' ')[-1] = '{k}', FALSE))) > 0 END AS has_{k.lower()}"
    for k in PRODUCT_KINDS
) + " FROM purchases"


def item_revenue_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase, each item's revenue in whole cents: the double times 100,
    truncated toward zero."""
    purchases = read_table(spark, data_dir, "purchases")
    cents = F.transform("items", lambda x: (x["item_revenue_in_usd"] * 100).cast("int"))
    return purchases.select("order_id", cents.alias("revenue_cents"))


ITEM_REVENUE_CENTS_SQL = """
SELECT order_id, list_transform(items, lambda x: CAST(trunc(x.item_revenue_in_usd * 100) AS INTEGER)) AS revenue_cents
FROM purchases
"""


def purchase_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase times from epoch microseconds, split into calendar parts (UTC)."""
    purchases = read_table(spark, data_dir, "purchases")
    t = F.timestamp_micros("transaction_timestamp")
    return purchases.select(
        "order_id",
        t.alias("transaction_time"),
        F.date_format(t, "yyyy-MM-dd").alias("date_text"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofweek(t).alias("day_of_week"),
        F.minute(t).alias("minute"),
        F.second(t).alias("second"),
        F.date_add(F.to_date(t), 2).alias("plus_two_days"),
    )


PURCHASE_TIME_PARTS_SQL = """
SELECT order_id, make_timestamp(transaction_timestamp) AS transaction_time,
       strftime(make_timestamp(transaction_timestamp), '%Y-%m-%d') AS date_text,
       CAST(year(make_timestamp(transaction_timestamp)) AS INTEGER) AS year,
       CAST(month(make_timestamp(transaction_timestamp)) AS INTEGER) AS month,
       CAST(dayofweek(make_timestamp(transaction_timestamp)) + 1 AS INTEGER) AS day_of_week,
       CAST(minute(make_timestamp(transaction_timestamp)) AS INTEGER) AS minute,
       CAST(second(make_timestamp(transaction_timestamp)) AS INTEGER) AS second,
       CAST(make_timestamp(transaction_timestamp) AS DATE) + 2 AS plus_two_days
FROM purchases
"""


def order_product_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase with the summed quantity of each catalogue item
    (NULL when absent)."""
    purchases = read_table(spark, data_dir, "purchases")
    lines = purchases.select("order_id", F.explode("items").alias("item")).select(
        "order_id", F.col("item.item_id").alias("item_id"), F.col("item.quantity").alias("quantity")
    )
    return lines.groupBy("order_id").pivot("item_id", CATALOGUE_ITEM_IDS).agg(F.sum("quantity"))


ORDER_PRODUCT_PIVOT_SQL = (
    "WITH lines AS (SELECT order_id, unnest(items) AS it FROM purchases) SELECT order_id, "
    + ", ".join(f"CAST(SUM(it.quantity) FILTER (WHERE it.item_id = '{i}') AS BIGINT) AS {i}" for i in CATALOGUE_ITEM_IDS)
    + " FROM lines GROUP BY order_id"
)


def clickpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buyers did before and what they bought: one row per purchase with
    its quantity of each catalogue item and its buyer's count of each event.

    The buyer is the user with the purchase's email (the smallest id if there
    are several); without one the event counts are NULL."""
    purchases = read_table(spark, data_dir, "purchases").select("order_id", "email")
    users = (
        read_table(spark, data_dir, "web_users").where("email is not null and user_id is not null")
        .groupBy("email").agg(F.min("user_id").alias("user_id"))
    )
    buyers = purchases.where("email is not null").join(users, "email").select("order_id", "user_id")
    paths = buyers.join(event_type_pivot(spark, data_dir), "user_id")
    orders = purchases.select("order_id").join(order_product_pivot(spark, data_dir), "order_id", "left")
    return orders.join(paths, "order_id", "left")


CLICKPATHS_SQL = f"""
WITH items AS ({ORDER_PRODUCT_PIVOT_SQL}), events AS ({EVENT_TYPE_PIVOT_SQL}),
     users AS (SELECT email, MIN(user_id) AS user_id FROM web_users WHERE email IS NOT NULL AND user_id IS NOT NULL GROUP BY email),
     buyers AS (SELECT order_id, user_id FROM purchases JOIN users USING (email))
SELECT order_id, items.* EXCLUDE (order_id), events.*
FROM (SELECT order_id FROM purchases) LEFT JOIN items USING (order_id) LEFT JOIN buyers USING (order_id)
LEFT JOIN events ON events.user_id = buyers.user_id
"""


def purchase_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines (1-based position) matched to the catalogue on item id.

    The catalogue is a small fixed table; Catalyst broadcasts it from its
    file-size estimate (below ``autoBroadcastJoinThreshold``) and falls back
    to a sort-merge join if it ever grows past that bound."""
    purchases = read_table(spark, data_dir, "purchases")
    products = read_table(spark, data_dir, "products")
    lines = purchases.select("order_id", "email", F.posexplode("items").alias("pos", "item")).select(
        "order_id",
        "email",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.item_id").alias("item_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.item_revenue_in_usd").alias("item_revenue_in_usd"),
    )
    return lines.join(products, "item_id").select(
        "order_id", "email", "position", "item_id", "quantity", "item_revenue_in_usd", "name",
        F.col("price").alias("list_price"),
    )


PURCHASE_ITEM_LOOKUP_SQL = """
WITH lines AS (SELECT order_id, email, unnest(items) AS it, unnest(generate_series(1, len(items))) AS position
               FROM purchases)
SELECT l.order_id, l.email, CAST(l.position AS INTEGER) AS position, l.it.item_id AS item_id,
       l.it.quantity AS quantity, l.it.item_revenue_in_usd AS item_revenue_in_usd, p.name, p.price AS list_price
FROM lines l JOIN products p ON l.it.item_id = p.item_id
"""


def sale_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sale label for every purchased item line at 80 percent of its unit
    price, through the registered SQL function (callable from SQL too)."""
    from lakeworks.functions.labels import register_sale_label

    fn = register_sale_label(spark)
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.select("order_id", F.posexplode("items").alias("pos", "item")).select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.item_id").alias("item_id"),
        F.expr(f"{fn}(item.item_name, item.price_in_usd)").alias("sale_label"),
    )


SALE_ANNOUNCEMENTS_SQL = """
WITH lines AS (SELECT order_id, unnest(items) AS it, unnest(generate_series(1, len(items))) AS position FROM purchases)
SELECT order_id, CAST(position AS INTEGER) AS position, it.item_id AS item_id,
       it.item_name || ' on sale: $' || CAST(CAST(round(CAST(it.price_in_usd * 0.8 AS DECIMAL(38,10)), 0) AS BIGINT) AS VARCHAR) AS sale_label
FROM lines
"""


SPEND = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])
DAILY_PURCHASES = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def spend_changes(purchases: DataFrame, *more: str) -> DataFrame:
    """Purchases as additions to the spend table, with ``more`` of their columns."""
    return purchases.where("email is not null").select(
        "email", F.lit(1).cast("long").alias("order_count"), F.col("purchase_revenue_in_usd").alias("total_revenue"),
        F.col("day").alias("first_day"), F.col("day").alias("last_day"), *more)


def spend_state() -> dict[str, Column]:
    """What the spend table holds of an email, from additions or earlier results."""
    return {"order_count": F.sum("order_count"), "total_revenue": F.sum("total_revenue"), "first_day": F.min("first_day"), "last_day": F.max("last_day")}


def merge_daily_spend(table: DataFrame, purchases: DataFrame) -> DataFrame:
    """Merge some days' purchases into the spend table: a known email adds their
    count and revenue and widens its span of days; a new one is inserted. Days
    may come in any order."""
    from lakeworks.operators.merge import WhenMatched, WhenNotMatched, merge

    source = purchases.where("email is not null").groupBy("email").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("purchase_revenue_in_usd").alias("total_revenue"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    old, new = F.col("`t.total_revenue`"), F.col("`s.total_revenue`")
    known = WhenMatched(set={
        "order_count": F.col("`t.order_count`") + F.col("`s.order_count`"),
        "total_revenue": F.coalesce(old + new, old, new),
        "first_day": F.least("`t.first_day`", "`s.first_day`"),
        "last_day": F.greatest("`t.last_day`", "`s.last_day`"),
    })
    return merge(table, source, ["email"], [known, WhenNotMatched()], check_unique_source=False)


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with an email, with their UTC purchase day."""
    purchases = read_table(spark, data_dir, "purchases").where(F.col("email").isNotNull())
    return purchases.select(
        "email",
        "purchase_revenue_in_usd",
        F.to_date(F.timestamp_micros("transaction_timestamp")).alias("day"),
    )


def user_spend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-email spend: order count, revenue, first and last day. Daily totals add
    up in any order, so one aggregate over all days equals merging them day by day
    with ``merge_daily_spend``."""
    from lakeworks.session import scratch_dir
    from lakeworks.sources.published import publish

    spend = daily_spend(spark, data_dir).groupBy("email").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("purchase_revenue_in_usd").alias("total_revenue"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    return publish(spend, scratch_dir(spark, "user_spend"))


USER_SPEND_UPSERT_SQL = """
SELECT email, COUNT(*) AS order_count, SUM(purchase_revenue_in_usd) AS total_revenue,
       MIN(CAST(make_timestamp(transaction_timestamp) AS DATE)) AS first_day,
       MAX(CAST(make_timestamp(transaction_timestamp) AS DATE)) AS last_day
FROM purchases WHERE email IS NOT NULL GROUP BY email
"""


def transaction_date() -> "F.Column":
    return F.to_date(F.timestamp_micros("transaction_timestamp"))


def purchases_generated_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases written to a table whose ``transaction_date`` is generated
    from the epoch-microsecond transaction time; a write supplying a wrong
    date fails and writes nothing."""
    from lakeworks.operators.generated import with_generated
    from lakeworks.session import scratch_dir

    purchases = read_table(spark, data_dir, "purchases").select(
        "order_id", "email", "transaction_timestamp", "purchase_revenue_in_usd"
    )
    path = scratch_dir(spark, "purchase_dates")
    with_generated(purchases, {"transaction_date": transaction_date()}).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PURCHASES_GENERATED_DATE_SQL = """
SELECT order_id, email, transaction_timestamp, purchase_revenue_in_usd,
       CAST(make_timestamp(transaction_timestamp) AS DATE) AS transaction_date
FROM purchases
"""


def buyer_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer email (null is its own group): the sorted distinct item ids
    over all their purchases, and the total units bought, folded per
    purchase with ``aggregate`` (a reduce over the items array) and summed.

    Item ids are exploded before they are collected, so each email's set is
    bounded by the catalogue and combines map-side; collecting whole id
    arrays and flattening them afterwards would keep one array per distinct
    basket, which grows without bound for a heavy buyer."""
    purchases = read_table(spark, data_dir, "purchases")
    units = F.coalesce(
        F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0))),
        F.lit(0).cast("bigint"),
    )
    per_purchase = purchases.select("email", "items", units.alias("units"))
    ids = per_purchase.select("email", F.explode_outer("items.item_id").alias("item_id"), F.lit(0).alias("units"))
    totals = per_purchase.select("email", F.lit(None).cast("string").alias("item_id"), "units")
    return (
        ids.unionByName(totals)
        .groupBy("email")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.sum("units").cast("bigint").alias("total_units"))
    )


BUYER_ITEM_SETS_SQL = """
SELECT email,
       list_sort(list_distinct(flatten(list(list_transform(items, lambda x: x.item_id)))))
         AS item_ids,
       CAST(SUM(list_reduce(list_prepend(0, list_transform(items, lambda x: COALESCE(x.quantity, 0))),
                            lambda a, b: a + b)) AS BIGINT) AS total_units
FROM purchases GROUP BY email
"""


def user_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contactable users: rows missing every field are dropped, the
    email is normalised (surrounding spaces removed, lower case) and a
    missing email is filled with an empty string; users without an id are
    dropped."""
    users = read_table(spark, data_dir, "web_users").na.drop(how="all")
    normalised = users.select(
        "user_id", F.lower(F.trim(F.col("email"))).alias("email"), "user_first_touch_timestamp"
    )
    return normalised.na.drop(subset=["user_id"]).na.fill({"email": ""}).distinct()


USER_CONTACT_LIST_SQL = """
SELECT DISTINCT user_id, COALESCE(lower(trim(email)), '') AS email, user_first_touch_timestamp
FROM web_users WHERE user_id IS NOT NULL
"""


WARRANTY_MONTHS = 24


def warranty_register(spark: SparkSession, data_dir: str, months: int = WARRANTY_MONTHS) -> DataFrame:
    """Every purchased item line with the last day of its warranty. Months count by
    the calendar: a purchase on the 31st ends on the last day of a shorter month."""
    lines = read_table(spark, data_dir, "purchases").where("transaction_timestamp is not null").select(
        "order_id", "email", F.timestamp_micros("transaction_timestamp").cast("date").alias("bought"), F.explode("items").alias("item"))
    return lines.select("order_id", "email", "item.item_id", "item.quantity", "bought", F.add_months("bought", months).alias("warranty_end"))


WARRANTY_REGISTER_SQL = f"""
WITH l AS (SELECT order_id, email, CAST(make_timestamp(transaction_timestamp) AS DATE) AS bought, unnest(items) AS i
           FROM purchases WHERE transaction_timestamp IS NOT NULL)
SELECT order_id, email, i.item_id AS item_id, i.quantity AS quantity, bought, CAST(bought + INTERVAL {WARRANTY_MONTHS} MONTH AS DATE) AS warranty_end FROM l
"""

PURCHASE_FIGURES = ["purchase_revenue_in_usd", "total_item_quantity", "unique_items"]


def purchase_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How varied the figures of purchases are, to notice copied or default values."""
    return value_profile(read_table(spark, data_dir, "purchases"), PURCHASE_FIGURES)


PURCHASE_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS value_count, COUNT(DISTINCT {c}) AS distinct_values, "
    f"CAST(SUM({c}) AS DOUBLE) AS total, CAST(SUM(DISTINCT {c}) AS DOUBLE) AS distinct_total FROM purchases"
    for c in PURCHASE_FIGURES
)
