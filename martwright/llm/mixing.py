"""Sample a corpus to target weights by allocating token budgets down a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to its
siblings, and only their combined shortfall is redistributed to the parent's siblings. Each leaf then
fills its budget in epochs, where an epoch is one pass over all its documents in a seeded order.

Budgets are computed from token counts alone. Each leaf gets a hash cutoff for its last epoch, so
documents can be filtered as they are read.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    explode,
    greatest,
    lag,
    least,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from martwright.llm.arrays import chunk_texts
from martwright.llm.corpus import pack_documents, unpack_documents, text_or_empty
from martwright.llm.prefix_sums import with_prefix_sum
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy, mapping column values to weights. Null and unlisted values get ``default``."""

    by: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, value: Column) -> Column:
        cases = (
            when(value == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``."""
    return regexp_count(text_or_empty(), lit(r"\S++")).cast("bigint")


def token_count(tokenizer_file: str) -> Column:
    """The number of tokens in the whole ``text`` by a model's own ``tokenizer.json``, without special tokens.

    The file is read here and travels with the job. Any padding or truncation that it asks for is turned off.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        for texts in batches:
            chunks = (chunk.to_pylist() for chunk in chunk_texts(texts))
            encoded = (
                tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
                for chunk in chunks
            )
            yield pa.array(
                [len(tokens) for chunk in encoded for tokens in chunk], pa.int64()
            )

    return arrow_udf(count_tokens, "bigint")(make_valid_utf8(text_or_empty()))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    scale: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return each sampled row once per epoch it appears in, with the 0-based epoch in ``epoch_column`` if set.

    The target size is ``total_tokens``, or else ``scale`` times the corpus token count, capped by ``max_epochs``.
    ``tokens`` defaults to ``word_count``; pass an expression such as ``token_count`` to override it. Documents are
    never truncated: each leaf takes the prefix of its shuffled documents that comes closest to its budget.

    Null is treated as a regular value at each level. Null and empty texts have zero tokens, and a leaf with no
    tokens yields no rows. Rows in a leaf with the same id and text are sampled or dropped together.
    Other columns pass through, except one named ``epoch_column``. Empty input yields empty output.
    """
    level_cols = [
        F.col(level.by) if isinstance(level.by, str) else level.by for level in levels
    ]
    leaf = array(*(col.cast("string") for col in level_cols)).alias("leaf")
    doc_hash = xxhash64("doc_id", text_or_empty()).alias("ticket")
    num_tokens = (
        greatest(lit(0), word_count() if tokens is None else tokens)
        .cast("bigint")
        .alias("tokens")
    )
    token_counts = materialize(docs.select(leaf, doc_hash, num_tokens), "token-counts")

    leaf_totals = materialize(
        token_counts.groupBy("leaf").agg(F.sum("tokens").alias("supply")), "supply"
    )
    budgets = plan_budgets(
        leaf_totals,
        levels,
        total_tokens=total_tokens,
        scale=scale,
        max_epochs=max_epochs,
    )
    epochs = materialize(
        budgets.selectExpr(
            "leaf", "budget div supply AS whole", "budget % supply AS rest"
        ),
        "epochs",
    )

    sort_key = xxhash64(lit(seed), "whole", "ticket")
    last_epoch = skew_aware_join(
        token_counts, epochs.filter("rest > 0"), ["leaf"]
    ).groupBy("leaf", "rest", sort_key.alias("draw"))
    prefix_sums = with_prefix_sum(
        last_epoch.agg(F.sum("tokens").alias("tokens")), F.col("tokens"), ["leaf"]
    )
    cutoffs = (
        prefix_sums.filter("2 * before + tokens <= 2 * rest")
        .groupBy("leaf")
        .agg(F.max("draw").alias("cut_off"))
    )
    plan = materialize(epochs.join(cutoffs, "leaf", "left"), "mixing-plan")

    num_copies = F.col("whole") + when(sort_key <= F.col("cut_off"), 1).otherwise(0)
    sampled = skew_aware_join(
        pack_documents(docs, leaf, doc_hash), plan, ["leaf"], profile=token_counts
    ).filter(num_copies > 0)
    exploded = sampled.select(
        "document", explode(sequence(lit(0), num_copies.cast("int") - 1)).alias("epoch")
    )
    return unpack_documents(
        exploded, **({epoch_column: F.col("epoch")} if epoch_column else {})
    )


def plan_budgets(
    leaf_totals: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    scale: float = 1.0,
    max_epochs: int = 1,
) -> DataFrame:
    """Add a token ``budget`` to each ``leaf`` (an array of one value per level) with positive ``supply`` and weights."""
    if not levels or max_epochs < 1 or scale < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "A mixture needs at least one level and one epoch, and a size that is not negative"
        )
    eligible = leaf_totals.filter("supply > 0")
    for depth, level in enumerate(levels):
        eligible = eligible.filter(level.weight_of(F.col("leaf")[depth]) > 0)

    target_tokens = (
        F.round(F.sum("supply") * scale) if total_tokens is None else lit(total_tokens)
    )
    budgets = leaf_totals.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        target_tokens.cast("bigint").alias("budget")
    )
    for depth, level in enumerate(levels):
        nodes = eligible.groupBy(
            F.slice("leaf", 1, depth).alias("parent"),
            F.slice("leaf", 1, depth + 1).alias("node"),
        )
        children = nodes.agg((F.sum("supply") * max_epochs).alias("capacity"))
        children = children.withColumn("weight", level.weight_of(F.col("node")[depth]))
        budgets = _allocate_parent_budget(
            children.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )
    return eligible.join(budgets.withColumnRenamed("node", "leaf"), "leaf")


def _allocate_parent_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, capping each child at its capacity.

    Siblings are sorted by the order in which they saturate. Each gives a candidate rate (tokens per unit of weight),
    assuming earlier siblings are at capacity and the others split the remainder. The true rate is the maximum.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "node"
    )
    running_window = saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = (
        F.col("budget") - F.sum("capacity").over(running_window) + F.col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    allocation = least("capacity", F.col("weight") * F.max("rate").over(sibling_window))
    # Round the running total rather than each allocation, so the integer budgets sum to the parent's.
    running_total = F.round(F.sum("share").over(running_window)).cast("bigint")
    return (
        children.withColumn("rate", remaining_budget / remaining_weight)
        .withColumn("share", allocation)
        .withColumn("reached", running_total)
        .select(
            "node",
            (
                F.col("reached") - lag("reached", default=0).over(saturation_window)
            ).alias("budget"),
        )
    )
