"""Batch queries against their reference SQL, on the standard and the odd
(nulls, repeats, repeated keys) data folders."""

import os

import pytest

from lakeworks.plans import customers, shop

from .oracle import assert_same, duck


CUSTOMER_CASES = [
    (customers.customer_rule_metrics, customers.CUSTOMER_RULE_METRICS_SQL),
    (customers.customer_rejects, customers.CUSTOMER_REJECTS_SQL),
    (customers.customers_current, customers.CUSTOMERS_CURRENT_SQL),
    (customers.customers_by_state, customers.CUSTOMERS_BY_STATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CUSTOMER_CASES, ids=[c[0].__name__ for c in CUSTOMER_CASES])
def test_customer_queries(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


def test_missing_customer_id_aborts_the_run(spark, odd_dir):
    # The odd folder holds change rows without a customer id.
    with pytest.raises(Exception, match="valid_id"):
        customers.customers_current(spark, odd_dir).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [(shop.buyer_item_sets, shop.BUYER_ITEM_SETS_SQL), (shop.user_contact_list, shop.USER_CONTACT_LIST_SQL)],
    ids=["buyer_item_sets", "user_contact_list"],
)
def test_added_queries(spark, data_root, folder, fn, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_python_label_is_callable_from_sql(spark):
    from lakeworks.functions.labels import register_python_sale_label

    name = register_python_sale_label(spark)
    assert spark.sql(f"SELECT {name}('Tent', 63.5) AS l").first()["l"] == "Tent on sale: $51"
