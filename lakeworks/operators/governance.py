"""Group-dependent views: redaction, row filters and masking.

The viewer's membership is resolved once per query (a Python boolean, or a
single lookup in a membership table) and enters the plan as a literal, so
the optimizer removes the branch that does not apply instead of testing it
per row. These views shape what a consumer reads; they are not access
control over the underlying files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.masking import REDACTED, mask_suffix


def is_member(members: DataFrame, user: str, group: str) -> bool:
    """Look up one (user, group) pair in a membership table with columns
    ``user`` and ``group``. Only one boolean reaches the driver."""
    hit = members.where((F.col("user") == F.lit(user)) & (F.col("group") == F.lit(group))).limit(1)
    return hit.count() > 0


def redact_columns(df: DataFrame, columns: Sequence[str], member: bool, text: str = REDACTED) -> DataFrame:
    """Members see ``text`` in place of the chosen columns; others see the
    values as text. Apply after any grouping so groups stay separate."""
    out = []
    for c in df.columns:
        if c in columns:
            out.append((F.lit(text) if member else F.col(c).cast("string")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def row_filter(df: DataFrame, predicate: Column, member: bool) -> DataFrame:
    """Members see only rows meeting ``predicate``; others see every row."""
    return df.where(predicate) if member else df


def mask_columns(df: DataFrame, columns: Sequence[str], member: bool) -> DataFrame:
    """Members see the chosen columns masked to their last two characters;
    others see the values as text."""
    out = []
    for c in df.columns:
        if c in columns:
            text = F.col(c).cast("string")
            out.append((mask_suffix(text) if member else text).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def active_grants(grants: DataFrame) -> DataFrame:
    """Grants in force: the latest GRANT/REVOKE event per (principal,
    privilege, object) is a GRANT. ``grants`` has columns time, action,
    principal, privilege, object."""
    latest = grants.groupBy("principal", "privilege", "object").agg(
        F.max_by("action", F.struct("time", F.col("action") == F.lit("REVOKE"))).alias("action")
    )
    return latest.where(F.col("action") == F.lit("GRANT")).drop("action")


def access_audit(grants: DataFrame, members: DataFrame, objects: DataFrame) -> DataFrame:
    """Who can read which table or view.

    ``members`` maps users to groups (user, group); ``objects`` lists each
    table or view with its schema, catalog and owner (object, schema,
    catalog, owner). A user can read an object they own, or one on which
    they (or a group they belong to) hold SELECT while also holding USAGE
    on its schema and its catalog; nothing is inherited from the parents.
    A grant principal that is not a group is a user. Only (user, object)
    pairs with a grant or ownership are considered, so no user-by-object
    product is formed."""
    groups = members.select(F.col("group").alias("principal")).distinct()
    direct = grants.select("principal").distinct().join(groups, "principal", "left_anti")
    principals = (
        members.select(F.col("user"), F.col("group").alias("principal"))
        .unionByName(members.select("user", F.col("user").alias("principal")))
        .unionByName(direct.select(F.col("principal").alias("user"), "principal"))
        .unionByName(objects.select(F.col("owner").alias("user"), F.col("owner").alias("principal")))
        .distinct()
    )
    held = active_grants(grants).join(principals, "principal").select("user", "privilege", "object").distinct()
    usage = held.where(F.col("privilege") == F.lit("USAGE")).select("user", F.col("object").alias("parent"))
    owned = objects.select(F.col("owner").alias("user"), F.col("object").alias("parent"))
    usable = usage.unionByName(owned).distinct()
    selects = held.where(F.col("privilege") == F.lit("SELECT")).select("user", "object")
    candidates = selects.unionByName(objects.select(F.col("owner").alias("user"), "object")).distinct()
    with_parents = candidates.join(objects, "object")
    schema_ok = usable.select("user", F.col("parent").alias("schema"), F.lit(True).alias("schema_usage"))
    catalog_ok = usable.select("user", F.col("parent").alias("catalog"), F.lit(True).alias("catalog_usage"))
    checked = with_parents.join(schema_ok, ["user", "schema"], "left").join(catalog_ok, ["user", "catalog"], "left")
    is_owner = F.col("owner") == F.col("user")
    grants_ok = F.coalesce("schema_usage", F.lit(False)) & F.coalesce("catalog_usage", F.lit(False))
    return checked.select(
        "user",
        "object",
        (is_owner | grants_ok).alias("can_read"),
        F.when(is_owner, F.lit("owner"))
        .when(grants_ok, F.lit("grant"))
        .when(~F.coalesce("schema_usage", F.lit(False)), F.lit("missing schema usage"))
        .otherwise(F.lit("missing catalog usage"))
        .alias("reason"),
    )
