"""What shop users do over time: visits, the way to a purchase, return after
signing up, and what to offer them next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.session import task_count
from lakeworks.sources.tables import read_table

#: Longest pause inside a session, in microseconds (30 minutes).
SESSION_GAP = 30 * 60 * 1_000_000
HOUR = 3600 * 1_000_000


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Number the sessions of each key: a new one starts after a longer pause."""
    order = Window.partitionBy(*keys).orderBy(start)
    pause = F.col(start) - F.lag(end).over(order) > SESSION_GAP
    return rows.withColumn("_new", F.when(pause, 1).otherwise(0)).withColumn("_session", F.sum("_new").over(order))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events grouped into sessions that end after 30 minutes without
    an event. Repeated rows count once.

    Sessions are formed in each hour first and then joined across hours, so a
    crawler's events spread over tasks and few rows per hour remain of them."""
    events = read_table(spark, data_dir, "web_events").distinct().select(
        "user_id", F.col("event_timestamp").alias("start"), F.floor(F.col("event_timestamp") / HOUR).alias("hour"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
    )
    pieces = _numbered(events, ["user_id", "hour"], "start", "start").groupBy("user_id", "hour", "_session").agg(
        F.min("start").alias("start"), F.max("start").alias("end"), F.count("*").alias("events"),
        F.count("revenue").alias("purchases"), F.sum("revenue").alias("revenue"),
    )
    return (
        _numbered(pieces.drop("_session"), ["user_id"], "start", "end").groupBy("user_id", "_session").agg(
            F.timestamp_micros(F.min("start")).alias("session_start"), F.timestamp_micros(F.max("end")).alias("session_end"),
            F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"),
        ).drop("_session")
    )


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events),
marked AS (SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER w > 1800000000 THEN 1 ELSE 0 END AS fresh
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
numbered AS (SELECT *, SUM(fresh) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session FROM marked)
SELECT user_id, make_timestamp(MIN(event_timestamp)) AS session_start, make_timestamp(MAX(event_timestamp)) AS session_end,
       COUNT(*) AS events, COUNT(ecommerce.purchase_revenue_in_usd) AS purchases,
       SUM(ecommerce.purchase_revenue_in_usd) AS revenue
FROM numbered GROUP BY user_id, session
"""

FUNNEL_STEPS = ["product_view", "add_item", "checkout", "finalize"]
#: Parts into which a user's events of a step are split, so that no user fills one task.
FUNNEL_PARTS = 8


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users get from viewing a product to buying, per traffic source of
    their first view. Each step counts at its first event after the step before."""
    events = read_table(spark, data_dir, "web_events").select("user_id", "event_name", "event_timestamp", "traffic_source")
    source = F.col("traffic_source")
    first = F.min(F.struct("event_timestamp", source.isNull().alias("unknown"), "traffic_source"))
    users = (
        events.where(F.col("event_name") == FUNNEL_STEPS[0]).groupBy("user_id").agg(first.alias("view"))
        .select("user_id", "view.traffic_source", F.col("view.event_timestamp").alias("at1"))
    )
    for step, name in enumerate(FUNNEL_STEPS[1:], start=2):
        before, at = f"at{step - 1}", f"at{step}"
        reached = (
            users.where(F.col(before).isNotNull())
            .select("user_id", before, F.explode(F.sequence(F.lit(0), F.lit(FUNNEL_PARTS - 1))).alias("part"))
        )
        later = (
            events.where(F.col("event_name") == name)
            .select("user_id", "event_timestamp", F.pmod(F.xxhash64("event_timestamp"), F.lit(FUNNEL_PARTS)).cast("int").alias("part"))
            .join(reached, ["user_id", "part"]).where(F.col("event_timestamp") > F.col(before))
            .groupBy("user_id").agg(F.min("event_timestamp").alias(at))
        )
        users = users.join(later, "user_id", "left")
    counts = users.groupBy("traffic_source").agg(*[F.count(f"at{i}").alias(f"n{i}") for i in range(1, len(FUNNEL_STEPS) + 1)])
    steps = [
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_name"), F.col(f"n{i}").alias("users"), (F.col(f"n{i}") / F.col("n1")).alias("share"))
        for i, name in enumerate(FUNNEL_STEPS, start=1)
    ]
    return counts.select("traffic_source", F.inline(F.array(*steps)))


PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT user_id, MIN(event_timestamp) AS t1 FROM web_events WHERE event_name = 'product_view' GROUP BY user_id),
s1 AS (SELECT v.user_id, t1, MIN(traffic_source) AS traffic_source FROM v JOIN web_events e
       ON e.user_id = v.user_id AND e.event_timestamp = t1 AND event_name = 'product_view' GROUP BY v.user_id, t1),
s2 AS (SELECT s.user_id, MIN(event_timestamp) AS t2 FROM s1 s JOIN web_events e
       ON e.user_id = s.user_id AND event_timestamp > t1 AND event_name = 'add_item' GROUP BY s.user_id),
s3 AS (SELECT s.user_id, MIN(event_timestamp) AS t3 FROM s2 s JOIN web_events e
       ON e.user_id = s.user_id AND event_timestamp > t2 AND event_name = 'checkout' GROUP BY s.user_id),
s4 AS (SELECT s.user_id, MIN(event_timestamp) AS t4 FROM s3 s JOIN web_events e
       ON e.user_id = s.user_id AND event_timestamp > t3 AND event_name = 'finalize' GROUP BY s.user_id),
c AS (SELECT traffic_source, COUNT(t1) AS n1, COUNT(t2) AS n2, COUNT(t3) AS n3, COUNT(t4) AS n4
      FROM s1 LEFT JOIN s2 USING (user_id) LEFT JOIN s3 USING (user_id) LEFT JOIN s4 USING (user_id) GROUP BY traffic_source)
SELECT traffic_source, 1 AS step, 'product_view' AS event_name, n1 AS users, 1.0::DOUBLE AS share FROM c
UNION ALL SELECT traffic_source, 2, 'add_item', n2, n2 / n1 FROM c
UNION ALL SELECT traffic_source, 3, 'checkout', n3, n3 / n1 FROM c
UNION ALL SELECT traffic_source, 4, 'finalize', n4, n4 / n1 FROM c
"""


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new users who buy in that month and in each month
    after it. Emails match regardless of case and outer spaces."""
    email = F.lower(F.trim("email")).alias("email")
    users = read_table(spark, data_dir, "web_users").where("user_id is not null")
    month = F.trunc(F.timestamp_micros(F.min("user_first_touch_timestamp")).cast("date"), "month")
    cohorts = users.groupBy("user_id").agg(month.alias("cohort_month")).where("cohort_month is not null")
    bought = (
        read_table(spark, data_dir, "purchases").where("email is not null and transaction_timestamp is not null")
        .select(email, F.trunc(F.timestamp_micros("transaction_timestamp").cast("date"), "month").alias("month")).distinct()
    )
    buyers = users.where("email is not null").select("user_id", email).distinct().join(bought, "email").select("user_id", "month").distinct()
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    since = F.months_between("month", "cohort_month").cast("int")
    return (
        buyers.join(cohorts, "user_id").where("month >= cohort_month")
        .groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("buyers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_users", "buyers", (F.col("buyers") / F.col("cohort_users")).alias("retention"))
    )


SIGNUP_RETENTION_SQL = """
WITH c AS (SELECT user_id, CAST(date_trunc('month', make_timestamp(MIN(user_first_touch_timestamp))) AS DATE) AS cohort_month
           FROM web_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING MIN(user_first_touch_timestamp) IS NOT NULL),
n AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM c GROUP BY cohort_month),
b AS (SELECT DISTINCT u.user_id, CAST(date_trunc('month', make_timestamp(p.transaction_timestamp)) AS DATE) AS month
      FROM web_users u JOIN purchases p ON lower(trim(u.email, ' ')) = lower(trim(p.email, ' '))),
r AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, COUNT(*) AS buyers
      FROM b JOIN c USING (user_id) WHERE month >= cohort_month GROUP BY ALL)
SELECT cohort_month, months_since, cohort_users, buyers, buyers / cohort_users AS retention FROM r JOIN n USING (cohort_month)
"""


#: Purchases whose buyers' offers one task works out, for a catalogue of some dozen products.
PURCHASES_PER_TASK = 10_000
#: Up to so many products their pairs are few enough to be sent to every task.
SMALL_CATALOGUE = 1000


def product_offers(spark: SparkSession, data_dir: str, offers: int = 3) -> DataFrame:
    """For every buyer, the products to offer next, by how many buyers of the
    buyer's products also have them.

    Buyers with the same set of products share one row of work: pairs of products
    and scores are formed per distinct set, whose size the catalogue bounds. A set is
    scored against the whole catalogue within one task, and the number of tasks grows
    with the purchases, so a task's memory doesn't."""
    purchases = read_table(spark, data_dir, "purchases")
    products = read_table(spark, data_dir, "products").select("item_id", F.col("name").alias("item_name"))
    baskets = (
        purchases.where("email is not null")
        .select("email", F.explode("items.item_id").alias("item_id"))
        .join(products, "item_id", "left_semi")
        .groupBy("email").agg(F.sort_array(F.collect_set("item_id")).alias("basket"))
    )
    sets = baskets.groupBy("basket").agg(F.count("*").alias("buyers"))
    together = (
        sets.select("basket", "buyers", F.explode("basket").alias("has"))
        .select("has", "buyers", F.explode("basket").alias("item_id")).where("has <> item_id")
        .groupBy("has", "item_id").agg(F.sum("buyers").alias("together"))
    )
    if products.count() <= SMALL_CATALOGUE:
        together = F.broadcast(together)
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "item_id")
    chosen = (
        sets.repartition(task_count(purchases, PURCHASES_PER_TASK), "basket")
        .select("basket", F.explode("basket").alias("has")).join(together, "has")
        .where(~F.array_contains("basket", F.col("item_id")))
        .groupBy("basket", "item_id").agg(F.sum("together").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers)
    )
    return baskets.join(chosen, "basket").join(products, "item_id").select("email", "rank", "item_id", "item_name", "score")


PRODUCT_OFFERS_SQL = """
WITH b AS (SELECT DISTINCT email, item_id FROM (SELECT email, unnest(items).item_id AS item_id FROM purchases WHERE email IS NOT NULL)
           WHERE item_id IN (SELECT item_id FROM products)),
t AS (SELECT x.item_id AS has, y.item_id, COUNT(*) AS together FROM b x JOIN b y ON x.email = y.email AND x.item_id <> y.item_id GROUP BY ALL),
s AS (SELECT b.email, t.item_id, CAST(SUM(together) AS BIGINT) AS score FROM b JOIN t ON b.item_id = t.has
      WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.email = b.email AND o.item_id = t.item_id) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY email ORDER BY score DESC, item_id) AS INT) AS rank FROM s)
SELECT email, rank, item_id, name AS item_name, score FROM r JOIN products USING (item_id) WHERE rank <= 3
"""


#: How long before a purchase a visit can have led to it, in days.
ATTRIBUTION_DAYS = 30
DAY = 24 * HOUR


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited to the traffic sources that brought the buyers: all to the
    first visit's source, all to the last one's, or shared between all of them.
    Visits count for 30 days; revenue without a visit goes to a null source.

    Visits are reduced to one row per buyer, day and source. A purchase is joined with
    those of the 29 whole days before it, and single visits are compared only on the two
    days that are partly inside, so a crawler's events never meet all of its purchases.
    Whole days are found by the blocks of 29 days that they lie in, as a purchase needs
    at most two of these. Both sides of every join grow with the shop, so none is
    broadcast: they are shuffled."""
    email = F.lower(F.trim("email")).alias("email")
    purchases = read_table(spark, data_dir, "purchases").select(
        "order_id", email, F.col("transaction_timestamp").alias("end"), F.coalesce("purchase_revenue_in_usd", F.lit(0.0)).alias("revenue"))
    timed = purchases.where("email is not null and end is not null").select("order_id", "email", "end")
    users = read_table(spark, data_dir, "web_users").where("user_id is not null").select("user_id", email).distinct().join(timed.hint("merge"), "email", "left_semi")
    whole_days = ATTRIBUTION_DAYS - 1
    block = lambda day: F.floor(day / whole_days)
    visits = (
        read_table(spark, data_dir, "web_events").where("traffic_source is not null and event_timestamp is not null")
        .select("user_id", F.col("event_timestamp").alias("at"), "traffic_source").join(users.hint("merge"), "user_id")
        .select("email", F.floor(F.col("at") / DAY).alias("day"), "at", "traffic_source")
        # The join by blocks looks for nulls, of which there are none. Doing so for all
        # three uses of the visits lets them share one shuffle.
        .where(block(F.col("day")).isNotNull()).repartition("email", "day")
    )
    source = F.col("traffic_source")
    found = {  # structs order by time, then by source
        "first": F.min(F.when(source.isNotNull(), F.struct("at", source))),
        "last": F.min(F.when(source.isNotNull(), F.struct(-F.col("at"), source))),
        "sources": F.collect_set(source),
    }

    def partly(edge: Column, ascending: bool) -> DataFrame:
        """What a purchase finds on the day of ``edge``, on its own side of it."""
        marks = timed.select("order_id", "email", edge.alias("at")).withColumn("day", F.floor(F.col("at") / DAY)).repartition("email", "day")
        span = Window.partitionBy("email", "day").orderBy(F.col("at") if ascending else -F.col("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        rows = visits.unionByName(marks, allowMissingColumns=True).select("order_id", *[value.over(span).alias(name) for name, value in found.items()])
        return rows.where("order_id is not null and first is not null")

    days = visits.groupBy("email", "day", source).agg(F.min("at").alias("from"), F.max("at").alias("to")).withColumn("block", block(F.col("day")))
    today = F.floor(F.col("end") / DAY)
    between = (
        timed.select("order_id", "email", today.alias("today"), F.explode(F.sequence(block(today - whole_days), block(today - 1))).alias("block"))
        .join(days.hint("merge"), ["email", "block"]).where(F.col("day").between(F.col("today") - whole_days, F.col("today") - 1))
        .select("order_id", F.struct(F.col("from").alias("at"), source).alias("first"), F.struct(-F.col("to"), source).alias("last"), F.array(source).alias("sources"))
    )
    touched = (
        between.unionByName(partly(F.col("end"), True)).unionByName(partly(F.col("end") - ATTRIBUTION_DAYS * DAY, False))
        .groupBy("order_id").agg(
            F.min("first").getField("traffic_source").alias("first"), F.min("last").getField("traffic_source").alias("last"),
            F.array_distinct(F.flatten(F.collect_list("sources"))).alias("sources"))
    )
    credited = purchases.select("order_id", "revenue").join(touched.hint("merge"), "order_id", "left").withColumn("traffic_source", F.explode_outer("sources"))
    whole = lambda place: F.sum(F.when(F.col(place).eqNullSafe(source), F.col("revenue")).otherwise(0.0))
    return credited.groupBy("traffic_source").agg(
        F.count("*").alias("purchases"), whole("first").alias("first_revenue"), whole("last").alias("last_revenue"),
        F.sum(F.col("revenue") / F.greatest(F.lit(1), F.coalesce(F.size("sources"), F.lit(1)))).alias("shared_revenue"),
    )


REVENUE_ATTRIBUTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, lower(trim(email, ' ')) AS email FROM web_users),
v AS (SELECT DISTINCT email, event_timestamp AS ts, traffic_source FROM web_events JOIN u USING (user_id)
      WHERE traffic_source IS NOT NULL AND email IS NOT NULL),
p AS (SELECT order_id, lower(trim(email, ' ')) AS email, transaction_timestamp AS t, COALESCE(purchase_revenue_in_usd, 0) AS revenue FROM purchases),
s AS (SELECT order_id, revenue, traffic_source, MIN(ts) AS first, MAX(ts) AS last
      FROM p LEFT JOIN v ON v.email = p.email AND ts BETWEEN t - 2592000000000 AND t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY first, traffic_source) AS from_first,
             row_number() OVER (PARTITION BY order_id ORDER BY last DESC, traffic_source) AS from_last, COUNT(*) OVER (PARTITION BY order_id) AS n FROM s)
SELECT traffic_source, COUNT(*) AS purchases, SUM(CASE WHEN from_first = 1 THEN revenue ELSE 0 END) AS first_revenue,
       SUM(CASE WHEN from_last = 1 THEN revenue ELSE 0 END) AS last_revenue, SUM(revenue / n) AS shared_revenue
FROM r GROUP BY traffic_source
"""
