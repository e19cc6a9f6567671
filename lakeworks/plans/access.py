"""Who can read which table, from the record of granted and revoked rights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.governance import access_audit
from lakeworks.sources.tables import read_table


def readable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and table or view that the user can read: as its owner,
    or by SELECT on it with USAGE of its schema and catalog, held directly or by
    a group. Tables whose schema isn't listed are readable by their owner only."""
    listed = read_table(spark, data_dir, "data_objects")
    schemas = listed.where("object_type = 'SCHEMA'").select(F.col("object_id").alias("schema"), F.col("parent_id").alias("catalog"))
    tables = listed.where("object_type in ('TABLE', 'VIEW')").select(
        F.col("object_id").alias("object"), "object_type", "object_name", F.col("parent_id").alias("schema"), "owner"
    )
    parents = listed.where("object_type in ('CATALOG', 'SCHEMA')").select(
        F.col("object_id").alias("object"), F.lit(None).cast("bigint").alias("schema"), F.lit(None).cast("bigint").alias("catalog"), "owner"
    )
    objects = tables.join(schemas, "schema", "left").select("object", "schema", "catalog", "owner").unionByName(parents)
    members = read_table(spark, data_dir, "group_members").where("user_name is not null").select(
        F.col("user_name").alias("user"), F.col("group_name").alias("group")
    ).distinct()
    events = read_table(spark, data_dir, "grant_events").select(
        F.col("event_time").alias("time"), "action", F.col("grantee").alias("principal"), "privilege", F.col("object_id").alias("object"), "grantee_type"
    )
    groups = members.select(F.col("group").alias("principal")).distinct()
    grants = events.where("grantee_type = 'USER'").unionByName(events.where("grantee_type = 'GROUP'").join(groups, "principal", "left_semi"))
    return (
        access_audit(grants, members, objects).where("can_read and user is not null").join(tables, "object")
        .select(F.col("user").alias("user_name"), F.col("object").alias("object_id"), "object_type", "object_name", "reason")
    )


READABLE_TABLES_SQL = """
WITH latest AS (SELECT grantee_type, grantee, privilege, object_id, action, row_number() OVER (
                PARTITION BY grantee_type, grantee, privilege, object_id ORDER BY event_time DESC, action DESC) AS rn FROM grant_events),
held AS (SELECT DISTINCT COALESCE(user_name, grantee) AS user_name, privilege, object_id
         FROM latest LEFT JOIN group_members ON grantee_type = 'GROUP' AND group_name = grantee
         WHERE rn = 1 AND action = 'GRANT' AND (grantee_type = 'USER' OR user_name IS NOT NULL)
         UNION SELECT owner, 'USAGE', object_id FROM data_objects WHERE object_type IN ('CATALOG', 'SCHEMA') AND owner IS NOT NULL),
t AS (SELECT * FROM data_objects WHERE object_type IN ('TABLE', 'VIEW'))
SELECT owner AS user_name, object_id, object_type, object_name, 'owner' AS reason FROM t WHERE owner IS NOT NULL
UNION ALL
SELECT h.user_name, t.object_id, t.object_type, t.object_name, 'grant' FROM t
JOIN held h ON h.object_id = t.object_id AND h.privilege = 'SELECT' AND h.user_name IS DISTINCT FROM t.owner
JOIN held s ON s.object_id = t.parent_id AND s.privilege = 'USAGE' AND s.user_name = h.user_name
JOIN data_objects o ON o.object_id = t.parent_id AND o.object_type = 'SCHEMA'
JOIN held c ON c.object_id = o.parent_id AND c.privilege = 'USAGE' AND c.user_name = h.user_name
"""
