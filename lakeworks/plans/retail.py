"""Retail chain: landed sales orders enriched from the customer master,
per-city daily sales, typed copies and constraint checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.constraints import checked_write
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

CUSTOMER_ATTRIBUTES = ["state", "city", "lon", "lat", "units_purchased", "loyalty_segment"]


def plain_int(text: Column) -> Column:
    """The text as an INT when it is a plain (optionally signed) integer in
    range, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def clean_sales_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a number, typed order time and the matching customer's
    attributes (left join on id and exact name). Exact copies in the master
    are collapsed first so a copy never doubles an order."""
    master = customers.dropDuplicates(["customer_id", "customer_name"]).select(
        "customer_id", "customer_name", *CUSTOMER_ATTRIBUTES
    )
    typed = orders.where(F.col("order_number").isNotNull()).select(
        "customer_id",
        "customer_name",
        "number_of_line_items",
        F.timestamp_seconds(F.col("order_datetime").try_cast("bigint")).alias("order_datetime"),
        "order_number",
        "ordered_products",
    )
    return typed.join(master, ["customer_id", "customer_name"], "left").select(
        "customer_id",
        "customer_name",
        "number_of_line_items",
        "order_datetime",
        F.to_date("order_datetime").alias("order_date"),
        "order_number",
        "ordered_products",
        *CUSTOMER_ATTRIBUTES,
    )


def sales_orders_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail orders with a typed order time, enriched from the customer
    master; orders without a number are dropped."""
    return clean_sales_orders(
        read_table(spark, data_dir, "retail_orders"), read_table(spark, data_dir, "retail_customers")
    )


SALES_ORDERS_CLEANED_SQL = """
WITH m AS (SELECT DISTINCT ON (customer_id, customer_name) * FROM retail_customers)
SELECT o.customer_id, o.customer_name, o.number_of_line_items,
       make_timestamp(TRY_CAST(o.order_datetime AS BIGINT) * 1000000) AS order_datetime,
       CAST(make_timestamp(TRY_CAST(o.order_datetime AS BIGINT) * 1000000) AS DATE) AS order_date,
       o.order_number, o.ordered_products, m.state, m.city, m.lon, m.lat, m.units_purchased, m.loyalty_segment
FROM retail_orders o LEFT JOIN m ON o.customer_id = m.customer_id AND o.customer_name = m.customer_name
WHERE o.order_number IS NOT NULL
"""


def sales_by_city(cleaned: DataFrame, city: str) -> DataFrame:
    """Daily sales per customer and currency for one city: sum of element
    price (not price times quantity), sum of quantity, count of product ids."""
    lines = cleaned.where(F.col("city") == F.lit(city)).select(
        "order_date", "city", "customer_id", "customer_name", F.explode("ordered_products").alias("p")
    )
    return (
        lines.groupBy("order_date", "city", "customer_id", "customer_name", F.col("p.curr").alias("curr"))
        .agg(
            F.sum("p.price").alias("sales"),
            F.sum("p.qty").alias("quantity"),
            F.count("p.id").alias("product_count"),
        )
        .select("city", "order_date", "customer_id", "customer_name", "curr", "sales", "quantity", "product_count")
    )


def city_sales(spark: SparkSession, data_dir: str, city: str = "Los Angeles") -> DataFrame:
    """Daily sales per customer and currency for one city, materialised as a
    table recomputed from the cleaned orders after each update."""
    result = sales_by_city(sales_orders_cleaned(spark, data_dir), city)
    path = scratch_dir(spark, "city_sales")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CITY_SALES_SQL = f"""
WITH c AS ({SALES_ORDERS_CLEANED_SQL}),
     l AS (SELECT order_date, city, customer_id, customer_name, unnest(ordered_products) AS p FROM c
           WHERE city = 'Los Angeles')
SELECT city, order_date, customer_id, customer_name, p.curr AS curr, CAST(SUM(p.price) AS BIGINT) AS sales,
       CAST(SUM(p.qty) AS BIGINT) AS quantity, COUNT(p.id) AS product_count
FROM l GROUP BY order_date, city, customer_id, customer_name, p.curr
"""


def retype_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "customer_id",
        "customer_name",
        F.coalesce(plain_int(F.col("number_of_line_items")), F.lit(0)).alias("line_items"),
        F.timestamp_seconds(F.col("order_datetime").try_cast("bigint")).alias("ordered_at"),
        "order_number",
        "ordered_products",
    )


def retail_orders_retype(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy landed retail orders into a typed table: the line-item count as
    an integer (0 when not a plain integer, e.g. 'NA'), the order time as a
    timestamp. The copy is written as a new table and read back."""
    path = out_dir or scratch_dir(spark, "retail_orders_typed")
    retype_orders(read_table(spark, data_dir, "retail_orders")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


RETAIL_ORDERS_RETYPE_SQL = """
SELECT customer_id, customer_name,
       COALESCE(CASE WHEN regexp_matches(number_of_line_items, '^[+-]?[0-9]+$')
                     THEN TRY_CAST(number_of_line_items AS INTEGER) END, 0) AS line_items,
       make_timestamp(TRY_CAST(order_datetime AS BIGINT) * 1000000) AS ordered_at,
       order_number, ordered_products
FROM retail_orders
"""


def retail_order_rules() -> dict[str, Column]:
    """The order table's constraints; a null or unreadable value violates."""
    n = plain_int(F.col("number_of_line_items"))
    return {
        "valid_order_number": F.col("order_number").isNotNull(),
        "positive_line_items": n > 0,
        "line_count_matches": n == F.size("ordered_products"),
    }


def retail_orders_constraints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the order table's rules in one pass and publish it only when
    none is violated. Returns one row per violated rule with its count."""
    orders = read_table(spark, data_dir, "retail_orders")
    path = out_dir or scratch_dir(spark, "retail_orders_checked")
    return checked_write(spark, orders, retail_order_rules(), path)


RETAIL_ORDERS_CONSTRAINTS_SQL = """
WITH t AS (SELECT CASE WHEN regexp_matches(number_of_line_items, '^[+-]?[0-9]+$')
                       THEN TRY_CAST(number_of_line_items AS INTEGER) END AS n, * FROM retail_orders),
     c AS (SELECT 'valid_order_number' AS rule, COUNT(*) FILTER (WHERE order_number IS NULL) AS violations FROM t
           UNION ALL SELECT 'positive_line_items', COUNT(*) FILTER (WHERE NOT COALESCE(n > 0, FALSE)) FROM t
           UNION ALL SELECT 'line_count_matches', COUNT(*) FILTER (WHERE NOT COALESCE(n = len(ordered_products), FALSE)) FROM t)
SELECT rule, violations FROM c WHERE violations > 0
"""


REPORTS = "reports"


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product line sold in the web shop and the retail chain. Repeated retail
    rows count once; ``at`` is null where the time can't be read."""
    web = read_table(spark, data_dir, "purchases").select("transaction_timestamp", F.explode("items").alias("item")).select(
        F.timestamp_micros("transaction_timestamp").alias("at"), F.lit("web").alias("channel"), "item.item_id",
        F.lit("USD").alias("currency"), F.col("item.quantity").alias("units"), F.col("item.item_revenue_in_usd").alias("revenue"),
    )
    retail = read_table(spark, data_dir, "retail_orders").distinct().select("order_datetime", F.explode("ordered_products").alias("item")).select(
        F.timestamp_seconds(F.col("order_datetime").try_cast("bigint")).alias("at"), F.lit("retail").alias("channel"),
        F.col("item.id").alias("item_id"), F.col("item.curr").alias("currency"), F.col("item.qty").alias("units"),
        F.col("item.price").cast("double").alias("revenue"),
    )
    return web.unionByName(retail)


def monthly_product_sales(spark: SparkSession, data_dir: str, table: str = "monthly_product_sales") -> DataFrame:
    """Monthly units and revenue per product over web shop and retail chain,
    published as a managed table of the ``reports`` schema. A rerun replaces the
    whole table."""
    products = read_table(spark, data_dir, "products").select("item_id", F.col("name").alias("item_name"))
    sales = (
        product_sales(spark, data_dir)
        .groupBy(F.trunc(F.to_date("at"), "month").alias("month"), "channel", "item_id", "currency")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        .join(products, "item_id", "left")
        .select("month", "channel", "item_id", "currency", "item_name", "units", "revenue")
    )
    if not spark.catalog.databaseExists(REPORTS):
        spark.sql(f"CREATE SCHEMA {REPORTS} LOCATION '{scratch_dir(spark, REPORTS)}'")
    # computed in full before the table is replaced, so a failed run leaves the old rows
    staged = scratch_dir(spark, table)
    sales.write.parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").saveAsTable(f"{REPORTS}.{table}")
    return spark.table(f"{REPORTS}.{table}")


MONTHLY_PRODUCT_SALES_SQL = """
WITH w AS (SELECT make_timestamp(transaction_timestamp) AS sold, 'web' AS channel, unnest(items) AS i FROM purchases),
r AS (SELECT make_timestamp(TRY_CAST(order_datetime AS BIGINT) * 1000000) AS sold, 'retail' AS channel, unnest(ordered_products) AS i
      FROM (SELECT DISTINCT * FROM retail_orders)),
s AS (SELECT sold, channel, i.item_id AS item_id, 'USD' AS currency, i.quantity AS units, i.item_revenue_in_usd AS revenue FROM w
      UNION ALL SELECT sold, channel, i.id, i.curr, i.qty, CAST(i.price AS DOUBLE) FROM r),
g AS (SELECT CAST(date_trunc('month', sold) AS DATE) AS month, channel, item_id, currency, CAST(SUM(units) AS BIGINT) AS units,
             SUM(revenue) AS revenue FROM s GROUP BY ALL)
SELECT month, channel, g.item_id, currency, name AS item_name, units, revenue FROM g LEFT JOIN products p ON g.item_id = p.item_id
"""
