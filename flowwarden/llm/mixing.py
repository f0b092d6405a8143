"""Mix sources to target weights using capped water-filling and only built-in Spark functions.

Sampling quotas are computed per source: every document is repeated `whole` times, plus once more if its seeded hash is
at most the source's `cutoff`. Applying a mixture is therefore a lookup, and planning never sorts or shuffles the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from flowwarden.llm.tables import read_corpus, select_joined_columns
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import number_rows, with_running_aggregates
from flowwarden.session import materialize, materialize_with_aggregates
from flowwarden.sources.tables import DataLocation

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Cutoffs are first located in a histogram of the hashes' leading bits, so only 1/4096 of a source is ever sorted.
_BIN_BITS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: target `budget` times the corpus word count, with at most `max_epochs` epochs per source."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs cannot be negative")


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with null last."""
    sources, _ = number_rows(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        weights[((col("row_no") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mixture(
    documents: DataFrame, weights: DataFrame, mix: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute the copy count for each row of `documents` (doc_id, text, source), given `weights` (source, weight).

    Returns doc_id, size (word count), source_size, target (the source's target word count), taken (size times copies),
    copies and source. A source's sampled word count differs from its target by at most half a document.

    Null or empty texts have size 0, and long texts are not truncated. Null is treated as a regular source. Sources
    with no positive weight or no words get no copies, and the weights of a source listed twice are summed.
    Duplicate rows all count, and rows with the same or a null id are sampled together. If every source reaches its
    cap, the mixture stays under budget. Sources with equal cap-to-weight ratios are capped together, so their order
    does not matter. Empty input returns no rows, and other columns are ignored.
    """
    word_counts = _count_document_words(documents)
    quotas = _compute_source_quotas(word_counts, weights, mix)
    joined = word_counts.join(quotas, struct("source") == quotas["key"])
    copies = _copy_count(quotas, col("doc_id"), mix)
    sampled_words = (col("size") * copies).alias("taken")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, mix: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each row of `documents` by its copy count from `plan_mixture`, preserving all columns."""
    quotas = _compute_source_quotas(_count_document_words(documents), weights, mix)
    joined = documents.join(quotas, struct(documents["source"]) == quotas["key"])
    repeats = explode(
        array_repeat(lit(True), _copy_count(quotas, documents["doc_id"], mix))
    )
    return select_joined_columns(joined.select(documents["*"], repeats), documents)


def _count_document_words(documents: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(documents.select("doc_id", "source", word_count.alias("size")))


def _sampling_hash(doc_id: Column, mix: MixtureConfig) -> Column:
    return xxhash64(lit(mix.seed), doc_id)


def _copy_count(quotas: DataFrame, doc_id: Column, mix: MixtureConfig) -> Column:
    return quotas["whole"] + when(
        _sampling_hash(doc_id, mix) <= quotas["cutoff"], 1
    ).otherwise(0)


def _compute_source_quotas(
    word_counts: DataFrame, weights: DataFrame, mix: MixtureConfig
) -> DataFrame:
    """Compute source_size, target, full epochs (`whole`) and the `cutoff` for the remainder (`rest`) per source `key`."""
    hashed = word_counts.select(
        struct("source").alias("key"),
        "size",
        _sampling_hash(col("doc_id"), mix).alias("draw"),
    )
    hashed = hashed.withColumn("bin", shiftright("draw", 64 - _BIN_BITS))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    remainder = col("target") - epochs * col("source_size")
    targets = materialize(
        _compute_source_targets(hashed, weights, mix).withColumns(
            {"whole": epochs, "rest": remainder}
        )
    )

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "size"
        )

    bins = (
        hashed.groupBy("key", "bin")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", sum_preceding_words("bin"))
    )
    cutoff_bins = bins.join(targets, "key").where(
        "before < rest AND rest <= before + size"
    )
    cutoff_bins = cutoff_bins.selectExpr("key", "bin", "rest - before AS wanted")
    candidates = hashed.join(broadcast_if_small(cutoff_bins), ["key", "bin"])
    candidates = candidates.groupBy("key", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    candidates = candidates.withColumn(
        "fits", sum_preceding_words("draw") + col("size") / 2 <= col("wanted")
    )
    cutoff = coalesce(
        F.max(when(col("fits"), col("draw"))), try_subtract(F.min("draw"), lit(1))
    )
    return broadcast_if_small(
        targets.join(
            candidates.groupBy("key").agg(cutoff.alias("cutoff")), "key", "left"
        )
    )


def _compute_source_targets(
    hashed: DataFrame, weights: DataFrame, mix: MixtureConfig
) -> DataFrame:
    """Allocate target word counts by water-filling: each source gets its weight times a common level, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Capping the first few and redistributing the excess
    raises the level until the next source fits, so the final level is the maximum over all such prefixes.
    """
    weights = weights.where("weight > 0 AND weight < double('inf')").groupBy(
        struct("source").alias("key")
    )
    sources = hashed.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        weights.agg(F.sum(col("weight").cast("double")).alias("weight")), "key", "left"
    )
    sources = sources.fillna(0.0, "weight").withColumn(
        "cap", col("source_size") * float(mix.max_epochs)
    )
    sources, total_words, total_weight = materialize_with_aggregates(
        sources, F.sum("source_size"), F.sum("weight")
    )

    sums = {"caps": (F.sum, col("cap")), "weights": (F.sum, col("weight"))}
    cumulative = with_running_aggregates(
        sources.where("weight > 0"), [], [col("cap") / col("weight"), "key"], **sums
    )
    remaining_words = mix.budget * (total_words or 0) - (col("caps") - col("cap"))
    remaining_weight = greatest(
        (total_weight or 0) - (col("weights") - col("weight")), "weight"
    )
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "key", "source_size", least("cap", level * col("weight")).alias("target")
    )


def source_mixture(
    spark: SparkSession, data_dir: DataLocation, *, mix: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Plan a mixture of all documents, with source weights cycling through 1, 2, 3."""
    documents = read_corpus(spark, data_dir, "documents")
    return plan_mixture(documents, assign_cyclic_weights(documents), mix)
