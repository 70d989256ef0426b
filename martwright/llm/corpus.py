"""Shared helpers for reading corpus tables, building document keys and applying deduplication results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from martwright.operators.constraints import find_duplicate_keys
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize

KEY, ID_KEY = "document_key", "id_key"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a compact join key from a document's id and a hash of its text.

    The key is a struct, so joins on it are null-safe. Rows share a key only if both id and text are equal.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")).alias(
        KEY
    )


def null_safe_id_key(column: str = "doc_id") -> Column:
    """Build a null-safe join key from the id alone. When sorted, these take far less space than document keys."""
    return struct(col(column).alias("doc_id")).alias(ID_KEY)


def dedup_sort_key() -> Column:
    """Build the sort key that decides which duplicate is kept: smallest id first, null ids last."""
    return struct(col(f"{KEY}.doc_id").isNull().alias("is_unnamed"), col(KEY))


def pack_documents(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest each row in a ``document`` struct so that its column names cannot collide with ``extra_columns``."""
    return docs.select(struct("*").alias("document"), *extra_columns)


def unpack_documents(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``document`` struct. Each new column replaces the one with the same name, or is appended."""
    computed = packed.select(
        "document", *(column.alias(name) for name, column in new_columns.items())
    )
    doc_columns = {
        name.lower(): computed["document"][name].alias(name)
        for name in packed.schema["document"].dataType.names
    }
    return computed.select(
        *(doc_columns | {name.lower(): computed[name] for name in new_columns}).values()
    )


def keep_one_per_group(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``decisions``, which holds each row's id, document key and ``kept`` flag.

    If ids are unique, rows are joined on id. Otherwise they are joined on document key, and rows that share
    a kept key are reduced to one.
    """
    decisions = materialize(decisions.select("doc_id", KEY, "kept"), "decisions")
    if find_duplicate_keys(decisions, ["doc_id"]).isEmpty():
        dropped_ids = materialize(
            decisions.filter("NOT kept").select(null_safe_id_key()).orderBy(ID_KEY),
            "dropped-ids",
        )
        return unpack_documents(
            pack_documents(docs, null_safe_id_key()).join(
                dropped_ids, ID_KEY, "left_anti"
            )
        )

    key_stats = decisions.groupBy(KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(
        key_stats.filter("NOT kept OR rows > 1"), "duplicate-keys"
    )
    keyed_docs = pack_documents(docs, document_key())
    kept_docs = skew_aware_join(
        keyed_docs, affected_keys.select(KEY), [KEY], "left_anti"
    )
    if not (duplicate_keys := affected_keys.filter("kept").select(KEY)).isEmpty():
        representative = min_by("document", xxhash64(to_json("document"))).alias(
            "document"
        )
        kept_docs = kept_docs.unionByName(
            skew_aware_join(keyed_docs, duplicate_keys, [KEY], "left_semi")
            .groupBy(KEY)
            .agg(representative)
        )
    return unpack_documents(kept_docs)
