from lakeworks.plans import clickstream

from .oracle import assert_same, duck


def test_revenue_by_source_matches_sql(spark, sf001):
    df = clickstream.revenue_by_source(spark, sf001)
    assert df.columns == ["traffic_source", "total_rev", "avg_rev"]
    n = assert_same(df, duck(sf001), clickstream.REVENUE_BY_SOURCE_SQL, ordered=True)
    assert n == 3


def test_revenue_by_source_plan_prunes_and_pushes(spark, sf001):
    df = clickstream.revenue_by_source(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "IsNotNull(ecommerce.purchase_revenue_in_usd)" in plan
    assert "items" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_cluster_settings_scale_with_input():
    from lakeworks.session import cluster_settings

    small = cluster_settings(10 * 1024**3)
    big = cluster_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_sql_api_gives_the_same_result(spark, sf001):
    from lakeworks.sources.tables import register_views

    register_views(spark, sf001, ["web_events"])
    by_sql = spark.sql(clickstream.REVENUE_BY_SOURCE_SQL).collect()
    by_api = clickstream.revenue_by_source(spark, sf001).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in by_api]
