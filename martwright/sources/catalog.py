"""Helpers for Parquet tables in the session catalog, with or without a Hive metastore."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object
from pyspark.sql.types import StructType

from martwright.operators.frames import create_literal_df
from martwright.scratch import new_scratch_path
from martwright.sources import files


def quote_identifier(name: str) -> str:
    """Quote an identifier, optionally database-qualified, for use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Quote a string as a SQL literal, for use where parameter markers are not allowed."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database in the shared scratch directory and return its name."""
    name = f"{label}_{uuid4().hex}"
    location = files.qualify_path(spark, new_scratch_path(spark, label))
    spark.sql(
        f"CREATE DATABASE {quote_identifier(name)} LOCATION {quote_literal(location)}"
    )
    return name


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create a database if it does not exist and return its location URI."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}")
    return spark.catalog.getDatabase(quote_identifier(name)).locationUri


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> None:
    """Create a Parquet table if it does not exist, keeping column comments. A ``location`` makes it external."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    location_clause = (
        f"LOCATION {quote_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    table_definition = f"{quote_identifier(name)} ({schema.toDDL()})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_definition} USING PARQUET {partition_clause} {location_clause}"
    )


def set_table_location(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Point an external table at ``location``. If the schema is unchanged, this is a single catalog update."""
    quoted_name = quote_identifier(name)
    if spark.catalog.tableExists(quoted_name):
        if spark.catalog.getTable(quoted_name).tableType != "EXTERNAL":
            raise ValueError(f"The name {name} is taken by a managed table or a view")
        if spark.table(quoted_name).schema.simpleString() == schema.simpleString():
            spark.sql(
                f"ALTER TABLE {quoted_name} SET LOCATION {quote_literal(files.qualify_path(spark, location))}"
            )
            return
        drop_table(spark, name)
    create_table(spark, name, schema.toNullable(), location=location)


def create_preview_view(
    spark: SparkSession, view: str, table: str, rows: int = 10
) -> None:
    """Create or replace a view that returns up to ``rows`` arbitrary rows of a table."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(view)} AS SELECT * FROM {quote_identifier(table)} LIMIT {rows:d}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. Data files are deleted for managed tables and kept for external tables."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(name)}")


def append_rows(rows: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    rows.select(
        *rows.sparkSession.table(quote_identifier(name)).columns
    ).write.insertInto(quote_identifier(name))


def append_values(spark: SparkSession, name: str, values: Iterable[Sequence]) -> None:
    """Append literal rows, given in the table's column order."""
    append_rows(
        create_literal_df(spark, values, spark.table(quote_identifier(name)).schema),
        name,
    )


def replace_table(rows: DataFrame, name: str) -> None:
    """Overwrite the data and schema of a managed table with ``rows``.

    The rows are written to the staging table ``<name>__draft``, which is renamed to ``<name>__next`` once complete.
    Only then is the old table dropped. After an interruption, the next run drops any leftover staging table and
    promotes any leftover ``<name>__next``.
    """
    spark = rows.sparkSession
    staging_table = f"{name}__draft"
    next_table = f"{name}__next"

    def rename_table(old_name: str, new_name: str) -> None:
        drop_table(spark, new_name)
        spark.sql(
            f"ALTER TABLE {quote_identifier(old_name)} RENAME TO {quote_identifier(new_name)}"
        )

    if not spark.catalog.tableExists(quote_identifier(name)) and files.exists(
        spark, location := get_table_location(spark, name)
    ):
        raise FileExistsError(
            f"{location} holds a table that this catalog has forgotten; use a metastore"
        )
    if spark.catalog.tableExists(quote_identifier(next_table)):
        rename_table(next_table, name)
    drop_table(spark, staging_table)
    create_table(spark, staging_table, rows.schema.toNullable())
    rows.write.insertInto(quote_identifier(staging_table))
    rename_table(staging_table, next_table)
    rename_table(next_table, name)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's location, or its default managed table location if it does not exist."""
    if not spark.catalog.tableExists(quote_identifier(name)):
        database, _, table = name.rpartition(".")
        return f"{ensure_database(spark, database or spark.catalog.currentDatabase())}/{table.lower()}"
    metadata_df = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)} AS JSON")
    return metadata_df.select(get_json_object("json_metadata", "$.location")).first()[0]


def describe_columns(
    spark: SparkSession, name: str
) -> list[tuple[str, str, str | None]]:
    """Return the name, type and comment of each column of a table or view."""
    schema = spark.table(quote_identifier(name)).schema
    return [
        (field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for field in schema
    ]


def get_table_ddl(spark: SparkSession, name: str) -> str:
    """Return the ``CREATE`` statement for a table or view."""
    return spark.sql(f"SHOW CREATE TABLE {quote_identifier(name)}").first()[0]
