"""Queries that run each corpus operator on a full table with the ``recipe`` settings. Each takes a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from martwright.llm import decontamination, mixing, quality, recipe, sharding
from martwright.llm.corpus import read_table, text_or_empty
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.repeated_spans import remove_repeated_spans
from martwright.llm.simhash import find_near_duplicates
from martwright.llm.surrogates import replace_entities
from martwright.llm.url_filter import classify_urls


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalization."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    features_df = quality.extract_features(read_table(spark, data_dir, "documents"))
    model = quality.fit_to_labels(
        features_df, read_table(spark, data_dir, "labels").filter(~recipe.is_held_out())
    )
    return quality.score_documents(features_df, model).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the lexical features of its URL."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), recipe.URL_RULES
    ).drop("url")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with synthetic surrogates."""
    secret_key = spark.conf.get(
        recipe.SURROGATE_KEY_SETTING, recipe.TRIAL_SURROGATE_KEY
    ).encode()
    replaced = replace_entities(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), secret_key
    )
    return replaced.withColumn("n_entities", size("entity_kinds").cast("bigint"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    doc_metadata = docs.select(
        "doc_id",
        sharding.stored_size().alias("size"),
        checksum,
        lit("bytes").alias("law"),
    )
    assignments = sharding.assign_shards(
        doc_metadata,
        sharding.build_links(docs, text_or_empty()),
        recipe.NUM_SHARDS,
        col("size"),
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to the target mixture weights, returning one row per document and epoch."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "tokens", mixing.word_count()
    )
    mixture = mixing.sample_mixture(
        docs,
        recipe.build_mixture_levels(),
        scale=recipe.MIXTURE_SCALE,
        max_epochs=recipe.MAX_EPOCHS,
        tokens=col("tokens"),
    )
    return mixture.select(
        "doc_id",
        recipe.source_domain().alias("domain"),
        "lang",
        "source",
        "tokens",
        "epoch",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_HAMMING_DISTANCE,
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated substrings and return per-document removal counts and a digest of the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    num_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_spans(docs, recipe.MIN_REPEAT_BYTES).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.build_leak_report(docs, leaks)
