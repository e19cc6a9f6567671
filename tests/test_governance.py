import pytest

from lakeworks.operators.governance import access_audit, is_member


def test_access_audit_needs_select_and_both_usages(spark):
    # Made-up principals, grants and objects for the test.
    grants = spark.createDataFrame(
        [
            (1, "GRANT", "analysts", "SELECT", "main.shop.orders"),
            (1, "GRANT", "analysts", "USAGE", "main.shop"),
            (1, "GRANT", "analysts", "USAGE", "main"),
            (2, "GRANT", "bob", "SELECT", "main.shop.users"),
            (3, "GRANT", "carol", "SELECT", "main.shop.orders"),
            (3, "GRANT", "carol", "USAGE", "main"),
            (4, "GRANT", "dave", "SELECT", "main.shop.orders"),
            (5, "REVOKE", "dave", "SELECT", "main.shop.orders"),
        ],
        "time int, action string, principal string, privilege string, object string",
    )
    members = spark.createDataFrame([("alice", "analysts"), ("dave", "analysts")], "user string, group string")
    objects = spark.createDataFrame(
        [("main.shop.orders", "main.shop", "main", "owner1"), ("main.shop.users", "main.shop", "main", "bob")],
        "object string, schema string, catalog string, owner string",
    )
    got = {(r["user"], r["object"]): (r["can_read"], r["reason"]) for r in access_audit(grants, members, objects).collect()}
    assert got[("alice", "main.shop.orders")] == (True, "grant")
    assert got[("dave", "main.shop.orders")] == (True, "grant")
    assert got[("carol", "main.shop.orders")] == (False, "missing schema usage")
    assert got[("bob", "main.shop.users")] == (True, "owner")
    assert got[("owner1", "main.shop.orders")] == (True, "owner")
    assert ("alice", "main.shop.users") not in got


def test_membership_lookup(spark):
    # Made-up membership rows for the test.
    members = spark.createDataFrame([("u1", "g1")], "user string, group string")
    assert is_member(members, "u1", "g1")
    assert not is_member(members, "u2", "g1")


def test_mask_suffix_edges(spark):
    from lakeworks.functions.masking import mask_suffix, register_mask_suffix

    # Made-up values for the test.
    df = spark.createDataFrame([("a",), ("ab",), ("abc",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(mask_suffix("s")).collect()] == ["a", "ab", "*bc", None, ""]
    register_mask_suffix(spark)
    df.createOrReplaceTempView("masked_input")
    assert [r[0] for r in spark.sql("SELECT mask_suffix(s) FROM masked_input").collect()] == ["a", "ab", "*bc", None, ""]
