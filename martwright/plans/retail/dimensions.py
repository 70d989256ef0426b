"""Cast the SCD Type 2 dimensions, select their current rows and maintain their ``is_current`` flags."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    substring,
    to_json,
)

from martwright.functions.parsing import is_unparseable, parse_strict_date
from martwright.functions.times import count_days_inclusive
from martwright.operators.constraints import split_by_rule
from martwright.operators.frames import union_all
from martwright.operators.latest import get_latest_per_key
from martwright.operators.updates import update_from
from martwright.plans.retail.tables import RetailTables
from martwright.session import run_concurrently
from martwright.sources.releases import Release, TableStore

MAX_NAME_LENGTH = 128
MAX_PHONE_LENGTH = 20
# Sentinel dates for validity periods with an open start or end.
DEFAULT_VALIDITY_DATES = {
    "effective_from": date(1900, 1, 1),
    "effective_to": date(9999, 12, 31),
}

DIMENSION_QUARANTINE = "dimension_quarantine"
CURRENT_SHOPPERS = "current_shoppers"
SHOPPER_QUARANTINE = "shopper_quarantine"


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. A table with no ``label`` holds several dimensions, distinguished by ``kind``."""

    table: str
    label: str | None
    key: str
    name: str
    text_lengths: Mapping[str, int] = field(default_factory=dict)
    dates: tuple[str, ...] = ()

    def raw(self, tables: RetailTables) -> DataFrame:
        """Return this dimension's raw source table."""
        return getattr(tables, self.table)

    def member(self) -> list[Column]:
        """Return the ``dimension`` and ``member_id`` columns, which identify a member across all dimensions."""
        label = col("kind") if self.label is None else lit(self.label)
        return [label.alias("dimension"), col(self.key).alias("member_id")]

    def typed(self, df: DataFrame) -> DataFrame:
        """Truncate strings to their declared lengths and parse the date attributes. Unparseable dates become null."""
        max_lengths = {self.name: MAX_NAME_LENGTH, **self.text_lengths}
        truncated_cols = {
            column: substring(column, 1, length)
            for column, length in max_lengths.items()
        }
        return df.withColumns(
            truncated_cols
            | {column: parse_strict_date(col(column)) for column in self.dates}
        )


PRODUCTS = Dimension("products", "product", "product_id", "product_name")
PRODUCT_GROUPS = Dimension("product_groups", None, "group_id", "group_name")
PROMOTIONS = Dimension(
    "promotions",
    "promotion",
    "promo_id",
    "promo_name",
    dates=("start_date", "end_date"),
)
STORES = Dimension(
    "stores",
    "store",
    "store_id",
    "store_name",
    {"city": MAX_NAME_LENGTH, "region": MAX_NAME_LENGTH},
)
SHOPPERS = Dimension(
    "shoppers",
    "shopper",
    "customer_id",
    "customer_name",
    {"phone_number": MAX_PHONE_LENGTH},
    ("registration_date",),
)
DIMENSIONS = (PRODUCTS, PRODUCT_GROUPS, PROMOTIONS, STORES, SHOPPERS)


def current(df: DataFrame) -> DataFrame:
    """Return the rows flagged as current. Validity dates are ignored, and a member may have several current rows."""
    return df.filter(col("is_current") == 1)


def parse_validity_date(column: str) -> Column:
    """Parse ``effective_from`` or ``effective_to``, falling back to its sentinel date if null or unparseable."""
    return coalesce(parse_strict_date(col(column)), lit(DEFAULT_VALIDITY_DATES[column]))


def with_validity_dates(df: DataFrame) -> DataFrame:
    """Parse both validity date columns with ``parse_validity_date``."""
    return df.withColumns(
        {column: parse_validity_date(column) for column in DEFAULT_VALIDITY_DATES}
    )


def is_null_or_valid_date(column: str) -> Column:
    """Return a predicate that is true when the column is null or holds a valid date."""
    return ~is_unparseable(col(column), parse_strict_date(col(column)))


def get_current_promotions(promotions: DataFrame) -> DataFrame:
    """Return the ID, name, discount, dates and duration of each current promotion row."""
    return _with_duration(PROMOTIONS.typed(current(promotions))).select(
        "promo_id",
        "promo_name",
        "discount_percent",
        "start_date",
        "end_date",
        "promo_duration_days",
    )


def build_category_hierarchy(product_groups: DataFrame) -> DataFrame:
    """Return exactly one row per current category, with its current department if it has one.

    Deduplication keeps the highest version, breaking ties by the lowest names and department ID.
    """
    groups = PRODUCT_GROUPS.typed(current(product_groups))
    categories = groups.filter(col("kind") == "category").select(
        col("group_id").alias("category_id"),
        col("group_name").alias("category_name"),
        col("department_id").alias("parent_id"),
        "version_number",
    )
    departments = (
        groups.filter(col("kind") == "department")
        .groupBy(col("group_id").alias("department_id"))
        .agg(F.min("group_name").alias("department_name"))
    )
    attribute_cols = ("category_name", "department_id", "department_name")
    dedup_window = Window.partitionBy("category_id").orderBy(
        desc_nulls_last("version_number"), *map(asc_nulls_last, attribute_cols)
    )
    return (
        categories.join(departments, col("parent_id") == col("department_id"), "left")
        .withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select("category_id", *attribute_cols)
    )


def publish_dimensions(tables: RetailTables, store: TableStore) -> None:
    """Publish the full history of each dimension under its table name, cast to its declared types.

    Rows with an unparseable validity date go to ``DIMENSION_QUARANTINE`` as JSON. Categories, departments
    and brands are the ``category``, ``department`` and ``brand`` partitions of ``product_groups``.
    """
    has_valid_dates = is_null_or_valid_date("effective_from") & is_null_or_valid_date(
        "effective_to"
    )
    with store.draft() as draft:
        write_tasks, quarantine_dfs = [], []
        for dimension in DIMENSIONS:
            valid_df, rejected_df = split_by_rule(
                dimension.raw(tables), has_valid_dates
            )
            quarantine_dfs.append(
                rejected_df.select(
                    *dimension.member(), to_json(struct("*")).alias("raw_row")
                )
            )
            typed_df = with_validity_dates(dimension.typed(valid_df))
            if dimension is PROMOTIONS:
                typed_df = _with_duration(typed_df)
            draft.reset(dimension.table, typed_df.schema)
            write_tasks.append(
                partial(
                    draft.replace_parts,
                    dimension.table,
                    typed_df,
                    dimension.member()[0],
                )
            )
        run_concurrently(
            store.spark,
            *write_tasks,
            partial(draft.replace, DIMENSION_QUARANTINE, union_all(quarantine_dfs))
        )


def union_dimension_members(release: Release) -> DataFrame:
    """Union all published dimensions on their shared columns."""
    scd_cols = (*DEFAULT_VALIDITY_DATES, "is_current", "version_number")
    return union_all(
        release.read(dim.table).select(
            *dim.member(), col(dim.name).alias("member_name"), *scd_cols
        )
        for dim in DIMENSIONS
    )


def publish_current_shoppers(shoppers: DataFrame, store: TableStore) -> None:
    """Publish typed ``CURRENT_SHOPPERS``. Rows with an unparseable registration date go to ``SHOPPER_QUARANTINE``."""
    valid_df, rejected_df = split_by_rule(
        current(shoppers), is_null_or_valid_date("registration_date")
    )
    typed_df = SHOPPERS.typed(valid_df).select(
        "customer_id",
        "customer_name",
        "registration_date",
        "loyalty_level",
        "phone_number",
    )
    with store.draft() as draft:
        draft.replace(CURRENT_SHOPPERS, typed_df)
        draft.replace(SHOPPER_QUARANTINE, rejected_df)


def get_latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Return each member's rows with the latest ``effective_to``, with ``is_open`` marking open-ended versions.

    ``is_current`` is ignored, so this shows what the flag should be. Rows with an unparseable end date are skipped.
    """
    parsed_df = df.filter(is_null_or_valid_date("effective_to")).withColumn(
        "effective_to", parse_validity_date("effective_to")
    )
    is_open = col("effective_to") == lit(DEFAULT_VALIDITY_DATES["effective_to"])
    return get_latest_per_key(parsed_df, [key], "effective_to").withColumn(
        "is_open", is_open
    )


def repair_current_flags(store: TableStore, table: str, key: str) -> None:
    """Clear ``is_current`` on each row of a stored dimension whose member has a newer current version.

    The audit column ``was_updated`` marks the rows that this run changed.
    """
    with store.draft() as draft:
        df = draft.read(table)
        latest_versions = (
            current(df)
            .groupBy(key)
            .agg(F.max("version_number").alias("newest_version"))
        )
        is_superseded = (col("is_current") == 1) & (
            col("version_number") < col("newest_version")
        )
        draft.replace(
            table,
            update_from(
                df,
                latest_versions,
                [key],
                is_superseded,
                {"is_current": lit(0)},
                "was_updated",
            ),
        )


def _with_duration(promotions: DataFrame) -> DataFrame:
    return promotions.withColumn(
        "promo_duration_days", count_days_inclusive(col("start_date"), col("end_date"))
    )
