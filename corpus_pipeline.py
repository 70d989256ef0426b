"""Build training shards from raw documents: ``python corpus_pipeline.py TABLES OUTPUT [--store FOLDER]``.

``TABLES`` is a directory with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage reads
the full output of the previous one. All stages pass extra columns through and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, substring_index

from martwright.llm import decontamination, mixing, quality, recipe, sharding, simhash
from martwright.llm.corpus import read_table
from martwright.operators.frames import union_all
from martwright.scratch import materialize
from martwright.session import build_session
from martwright.sources import files
from martwright.sources.releases import TableStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null texts are scored as empty strings, and duplicate rows are kept or dropped together.
    All rows are kept unless the labels include both classes.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~recipe.is_held_out())
    return quality.filter_accepted(
        docs, quality.fit_to_labels(quality.extract_features(docs), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus towards the target weights, using a single epoch to avoid reintroducing duplicates.

    A null source is treated as a separate web source, and a null language as an unlisted language.
    """
    return mixing.sample_mixture(
        docs,
        recipe.build_mixture_levels(),
        scale=recipe.MIXTURE_SCALE,
        epoch_column=None,
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Exact duplicates have already been removed, so documents are linked by their first line, which pages
    from the same site tend to share. Null texts are not linked.
    """
    links = sharding.build_links(docs, substring_index("text", "\n", 1))
    return sharding.assign_shards(docs, links, recipe.NUM_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, store: TableStore) -> DataFrame:
    """Like ``run``, but checkpoint each result in ``store`` and skip stages that have already completed.

    An interrupted job loses only the stage in progress. A store is tied to one input directory and rejects
    any other. Changes to the input files or the recipe are not detected, so use a new store after either.
    """
    input_path = files.qualify_path(spark, sf_dir)
    if (
        stored_path := store.current().properties.get("input", input_path)
    ) != input_path:
        raise ValueError(
            f"The stages in {store.root} were computed from {stored_path}, not from {input_path}"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.current():
            with store.draft() as draft:
                draft.properties["input"] = input_path
                draft.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def build_attrition_report(
    spark: SparkSession, sf_dir: str, store: TableStore
) -> DataFrame:
    """Count documents per ``source`` (including null) in the input and after each completed stage in ``store``."""
    release = store.current()
    step_dfs = {"documents": read_table(spark, sf_dir, "documents")}
    step_dfs |= {name: release.read(name) for name, _ in STAGES if name in release}
    combined_df = union_all(
        [
            docs.select("source", lit(name).alias("step"))
            for name, docs in step_dfs.items()
        ]
    )
    return combined_df.groupBy("source").agg(
        *(count_if(col("step") == name).alias(name) for name in step_dfs)
    )


def main() -> None:
    """Run the pipeline and write to a new directory, partitioned by shard. Each file holds a sorted range of slots."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--store",
        help="shared folder that keeps the finished stages, for a rerun to continue from",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    if args.store:
        store = TableStore(spark, args.store)
        sharded_df = run_resumable(spark, args.tables, store)
        build_attrition_report(spark, args.tables, store).orderBy(
            desc("documents"), "source"
        ).show()
    else:
        sharded_df = run(spark, args.tables)
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
