"""Customer details over time: the span in which each version held, orders with
the details of their day, and address labels for current customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.names import register_plain_capitals
from lakeworks.operators.cleaning import pick_latest
from lakeworks.operators.timeline import as_of, with_next
from lakeworks.plans.customers import ATTRIBUTES, KEY, rule_sql, change_order, customer_rules
from lakeworks.plans.orders import ORDER_TIME_FORMAT
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

COUNTING_RULES = ["valid_operation", "valid_email"]


def counting_changes(feed: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The one change that counts per customer and timestamp, deletes included.

    ``earlier`` is a former result: adding late files to it gives the same
    changes as reading all files at once, so periods that are already written
    are corrected by deriving them again from the result."""
    valid = feed.where(F.col(KEY).isNotNull())
    for rule in customer_rules():
        if rule.name in COUNTING_RULES:
            valid = valid.where(rule.passed())
    changes = valid.withColumn("valid_from", F.timestamp_seconds(change_order()[0]))
    if earlier is not None:
        changes = changes.unionByName(earlier)
    return pick_latest(changes, [KEY, "valid_from"], change_order()[1:]).select(*changes.columns)


def periods(changes: DataFrame) -> DataFrame:
    """One row per version of a customer's details; a null ``valid_to`` marks
    the current one."""
    return (
        with_next(changes, KEY, "valid_from", "valid_to")
        .where("operation <> 'DELETE'").select(KEY, "valid_from", "valid_to", *ATTRIBUTES)
    )


def customer_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of every customer's details with the time span of each
    version. The order in which files land doesn't matter."""
    return periods(counting_changes(read_table(spark, data_dir, "customer_feed")))


CUSTOMER_PERIODS_SQL = f"""
WITH ranked AS (
  SELECT *, TRY_CAST(timestamp AS DOUBLE) AS changed, row_number() OVER (
           PARTITION BY customer_id, TRY_CAST(timestamp AS DOUBLE)
           ORDER BY (operation = 'DELETE') DESC, arrival_file DESC, name DESC NULLS LAST, email DESC NULLS LAST,
           address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST) AS rn
  FROM customer_feed
  WHERE customer_id IS NOT NULL AND COALESCE({rule_sql('valid_operation')}, FALSE) AND COALESCE({rule_sql('valid_email')}, FALSE)),
spans AS (
  SELECT *, make_timestamp(CAST(changed * 1000000 AS BIGINT)) AS valid_from,
         make_timestamp(CAST(lead(changed) OVER (PARTITION BY customer_id ORDER BY changed NULLS FIRST) * 1000000 AS BIGINT)) AS valid_to
  FROM ranked WHERE rn = 1)
SELECT customer_id, valid_from, valid_to, name, email, address, city, state, zip_code
FROM spans WHERE operation <> 'DELETE'
"""


def order_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the customer's details as they were when it was placed;
    nulls if the customer was unknown, not yet there or deleted at that time."""
    orders = read_table(spark, data_dir, "order_feed").select(
        "order_id",
        F.try_to_timestamp("order_timestamp", F.lit(ORDER_TIME_FORMAT)).alias("order_timestamp"),
        KEY,
        "notifications",
    )
    changes = counting_changes(read_table(spark, data_dir, "customer_feed")).select(KEY, "valid_from", "operation", *ATTRIBUTES)
    found = as_of(orders, changes, KEY, "order_timestamp", "valid_from", "details")
    there = F.col("details.operation") != "DELETE"
    return found.select(*orders.columns, *[F.when(there, F.col(f"details.{c}")).alias(c) for c in ATTRIBUTES])


ORDER_CUSTOMER_AS_OF_SQL = f"""
WITH o AS (SELECT order_id, try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS order_timestamp, customer_id, notifications
           FROM order_feed),
     p AS ({CUSTOMER_PERIODS_SQL})
SELECT o.*, p.name, p.email, p.address, p.city, p.state, p.zip_code
FROM o LEFT JOIN p ON o.customer_id = p.customer_id AND p.valid_from <= o.order_timestamp
     AND (p.valid_to IS NULL OR o.order_timestamp < p.valid_to)
"""

# '<digits> <street>', then perhaps a comma and more text.
ADDRESS_PATTERN = r"(?s)^([0-9]+) ([^,]+)(,.*)?$"
LABEL_COLUMNS = [KEY, "full_name", "house_number", "street", "unit", "city", "state", "zip_code"]
LABEL_FILE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def mailing_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Address labels of all current customers with a name and an address,
    written as delimited text with a header and read back. Addresses of another
    form give no house number, street and unit."""
    capitals = register_plain_capitals(spark)
    current = customer_periods(spark, data_dir).where("valid_to is null and name is not null and address is not null")

    def part(group: int):
        return F.when(F.col("address").rlike(ADDRESS_PATTERN), F.regexp_extract("address", ADDRESS_PATTERN, group))

    unit = F.regexp_extract(part(3), r"(?s)^.*?Unit ([0-9]*)", 1)
    labels = current.select(
        KEY,
        F.call_function(capitals, F.col("name")).alias("full_name"),
        part(1).alias("house_number"),
        F.regexp_replace(part(2), r"(^|\s)St\z", "$1Street").alias("street"),
        F.when(unit != "", unit).alias("unit"),
        "city", "state", "zip_code",
    )
    path = out_dir or scratch_dir(spark, "mailing_labels")
    labels.write.options(**LABEL_FILE).csv(path)
    schema = ", ".join(f"{c} STRING" for c in LABEL_COLUMNS)
    return spark.read.schema(schema).options(multiLine="true", **LABEL_FILE).csv(path)


MAILING_LABELS_SQL = rf"""
WITH p AS ({CUSTOMER_PERIODS_SQL}),
     parts AS (SELECT *, regexp_extract(address, '^([0-9]+) ([^,]+)(,.*)?$', ['number', 'street', 'rest'], 's') AS a
               FROM p WHERE valid_to IS NULL AND name IS NOT NULL AND address IS NOT NULL)
SELECT customer_id, replace(replace(upper(strip_accents(name)), 'Ø', 'O'), 'Ł', 'L') AS full_name,
       NULLIF(a.number, '') AS house_number,
       NULLIF(regexp_replace(a.street, '(^|\s)St$', '\1Street'), '') AS street,
       NULLIF(regexp_extract(a.rest, '^.*?Unit ([0-9]*)', 1, 's'), '') AS unit, city, state, zip_code
FROM parts
"""
