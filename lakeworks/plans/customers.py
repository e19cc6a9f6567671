"""Customer change feed: quality rules, quarantine and change capture into
the current customer table, plus the per-state count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.names import register_search_key
from lakeworks.operators import cdc
from lakeworks.operators.quality import DROP, FAIL, WARN, Rule, apply_rules, rejected_rows, rule_metrics
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

KEY = "customer_id"
ATTRIBUTES = ["name", "email", "address", "city", "state", "zip_code"]
CURRENT_COLUMNS = [KEY, "timestamp", *ATTRIBUTES]
RULES_DATASET = "customers_bronze_clean"

# Accepted email shape: local part, '@', domain, '.', 2 to 5 letters.
EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"


def customer_rules() -> list[Rule]:
    """The five rules on each change row."""
    is_delete = F.col("operation") == F.lit("DELETE")
    address_parts = [F.col(c).isNotNull() for c in ["address", "city", "state", "zip_code"]]
    full_address = address_parts[0] & address_parts[1] & address_parts[2] & address_parts[3]
    return [
        Rule("valid_id", F.col(KEY).isNotNull(), FAIL),
        Rule("valid_operation", F.col("operation").isNotNull(), DROP),
        Rule("valid_name", F.col("name").isNotNull() | is_delete, WARN),
        Rule("valid_address", full_address | is_delete, WARN),
        Rule("valid_email", F.col("email").rlike(EMAIL_PATTERN) | is_delete, DROP),
    ]


def sequence_number(col: str = "timestamp") -> Column:
    """The change sequence arrives as text; compare it as a number."""
    return F.col(col).try_cast("double")


def change_order() -> list[Column]:
    """Highest sequence wins; on ties a DELETE, then the later landed file,
    then the greater attribute tuple (nulls lowest)."""
    return [
        sequence_number(),
        (F.col("operation") == F.lit("DELETE")),
        F.col("arrival_file"),
        F.struct(*[F.col(c) for c in ATTRIBUTES]),
    ]


def clean_changes(feed: DataFrame) -> DataFrame:
    """Change rows that pass the drop rules; a missing key aborts the run."""
    return apply_rules(feed, customer_rules())


def capture_changes(clean: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Change-capture state (latest change per key, deletes kept) after
    applying ``clean`` on top of an earlier ``state``."""
    batch = cdc.with_change_order(clean, change_order())
    return cdc.merge_state(state, batch, [KEY])


def current_from_state(state: DataFrame) -> DataFrame:
    return cdc.visible(state, F.col("operation") == F.lit("DELETE"), CURRENT_COLUMNS)


def customer_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed counts per rule on the change feed, every rule
    evaluated on every row before any row is dropped."""
    feed = read_table(spark, data_dir, "customer_feed")
    return rule_metrics(feed, customer_rules(), RULES_DATASET)


def rule_sql(name: str) -> str:
    return {
        "valid_id": "customer_id IS NOT NULL",
        "valid_operation": "operation IS NOT NULL",
        "valid_name": "name IS NOT NULL OR operation = 'DELETE'",
        "valid_address": "(address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL) OR operation = 'DELETE'",
        "valid_email": "regexp_matches(email, '^([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})$') OR operation = 'DELETE'",
    }[name]


RULE_NAMES = ["valid_id", "valid_operation", "valid_name", "valid_address", "valid_email"]

CUSTOMER_RULE_METRICS_SQL = " UNION ALL ".join(
    f"SELECT 'customers_bronze_clean' AS dataset, '{r}' AS rule, "
    f"COUNT(*) FILTER (WHERE COALESCE({rule_sql(r)}, FALSE)) AS passed_records, "
    f"COUNT(*) FILTER (WHERE NOT COALESCE({rule_sql(r)}, FALSE)) AS failed_records FROM customer_feed"
    for r in RULE_NAMES
)


def customer_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of change rows removed by the drop rules, listing every
    rule each row fails. Written to a quarantine table and read back."""
    feed = read_table(spark, data_dir, "customer_feed")
    rejected = rejected_rows(feed, customer_rules()).select(
        KEY, "operation", "timestamp", "email", "arrival_file", "failed_rules"
    )
    path = out_dir or scratch_dir(spark, "customers_quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _failed_list_sql() -> str:
    parts = [f"CASE WHEN NOT COALESCE({rule_sql(r)}, FALSE) THEN '{r}' END" for r in sorted(RULE_NAMES)]
    return f"list_sort(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL))"


CUSTOMER_REJECTS_SQL = f"""
SELECT customer_id, operation, timestamp, email, arrival_file, {_failed_list_sql()} AS failed_rules
FROM customer_feed
WHERE NOT COALESCE({rule_sql('valid_operation')}, FALSE) OR NOT COALESCE({rule_sql('valid_email')}, FALSE)
"""


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers (one row per live key) from the change feed after
    the rules, with deletes applied. The result does not depend on how the
    landed files are split into runs."""
    feed = read_table(spark, data_dir, "customer_feed")
    return current_from_state(capture_changes(clean_changes(feed)))


CUSTOMERS_CURRENT_SQL = f"""
WITH clean AS (
  SELECT * FROM customer_feed
  WHERE COALESCE({rule_sql('valid_operation')}, FALSE) AND COALESCE({rule_sql('valid_email')}, FALSE)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY TRY_CAST(timestamp AS DOUBLE) DESC NULLS LAST,
         (operation = 'DELETE') DESC, arrival_file DESC, name DESC NULLS LAST, email DESC NULLS LAST,
         address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST) AS rn
  FROM clean)
SELECT customer_id, timestamp, name, email, address, city, state, zip_code FROM ranked
WHERE rn = 1 AND operation <> 'DELETE'
"""


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current customers per state (null state is its own group),
    materialised and read back."""
    counts = customers_current(spark, data_dir).groupBy("state").agg(F.count(F.lit(1)).alias("customer_count"))
    path = scratch_dir(spark, "customer_counts_state")
    counts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CUSTOMERS_BY_STATE_SQL = f"SELECT state, COUNT(*) AS customer_count FROM ({CUSTOMERS_CURRENT_SQL}) GROUP BY state"


def customer_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A key for every current customer's name, by which service staff find the
    customer however the name was typed."""
    function = register_search_key(spark)
    return customers_current(spark, data_dir).where("name is not null").selectExpr(f"{function}(name) AS name_key", KEY, "name", "city")
