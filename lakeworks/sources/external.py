"""External tables: files queried in place through the catalog, with the
read options declared once on the table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def create_external_table(
    spark: SparkSession, name: str, location: str, columns_ddl: str, fmt: str = "CSV",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Declare a table over files at ``location``; no data moves. Dropping
    the table later leaves the files."""
    opts = ", ".join(f"{k} '{v}'" for k, v in (options or {}).items())
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING {fmt} " + (f"OPTIONS ({opts}) " if opts else "")
        + f"LOCATION '{location}'"
    )
    return spark.table(name)


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """Make files added since the table was listed visible to queries."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
