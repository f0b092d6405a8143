"""Detect benchmark items in a corpus, including paraphrases, using latent semantic retrieval.

Corpus and benchmark passages are embedded by a randomised SVD of their TF-IDF matrix, and pairs with high cosine
similarity become candidates. A candidate is confirmed if enough words of the item's passage appear in order in the
document and, unless the match is near-verbatim, the document also contains the answer. Verbatim n-grams are also
looked up by hash, since they may be too small a part of a passage to show in its cosine similarity.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array

from flowwarden.llm.item_index import (
    ITEM_CATEGORIES,
    ItemIndex,
    LeakRules,
    classify_items,
)
from flowwarden.llm.latent import (
    LatentSpace,
    LsaConfig,
    fit_latent_space,
    count_word_frequencies,
)
from flowwarden.llm.tables import document_key, read_corpus, exclude_documents
from flowwarden.llm.words import Words, rebatch_by_size, tokenize_multilingual
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import (
    create_local_dataframe,
    materialize,
    materialize_with_aggregates,
    broadcast_value,
)
from flowwarden.sources.tables import DataLocation

_LEAK_SCHEMA = "key struct<doc_id: long, text_hash: long>, item_id long, cosine double, share double, has_answer boolean"

_HASH_BYTES, _ROW_BYTES = 8, 64
# When the benchmark is too large to broadcast, a task holds this many blocks of documents per block of items.
_DOCUMENT_BLOCKS = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    lsa: LsaConfig = LsaConfig(),
) -> DataFrame:
    """Find the items of `benchmark` (item_id, text, and optionally answer) in each row of `documents` (doc_id, text).

    Returns the document's `key`, item_id, and the cosine, share and has_answer of the best matching passage. Ties on
    share go to the higher cosine. Case and punctuation are ignored, and scripts without spaces are tokenized by
    character. An answer is present if its words appear contiguously anywhere in the document. For an item without an
    answer, the rarer half of the passage's words is used as a proxy, and half of those must be near the match. Items
    made up of a few common words are no evidence of a leak and never match; `classify_benchmark_items` identifies them.

    A benchmark that fits in one block is broadcast as hashes. A larger one is streamed through each document partition
    (tile), so the corpus is read twice regardless of benchmark size.

    Texts without words match nothing. Neither documents nor items are truncated. Duplicate rows in either table
    count once, and ids may be null. The result is empty if either table is empty. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = materialize(_deduplicate_items(benchmark))
    size_bytes = expr(
        f"sum({_HASH_BYTES}L * (size(words) + size(answer)) + {_ROW_BYTES})"
    )
    hashed_items, size_bytes = materialize_with_aggregates(
        _hash_items(items).where("size(words) > 0"), size_bytes
    )
    if not size_bytes:
        return create_local_dataframe(spark, [], _LEAK_SCHEMA)

    texts = documents.select(document_key(documents).alias("key"), documents["text"])
    space = fit_latent_space([texts, items], lsa).telling_apart(items)
    broadcast_space = broadcast_value(spark, space)
    if size_bytes <= rules.block_bytes:
        search = partial(
            _search_item_block,
            broadcast_value(spark, hashed_items.toArrow()),
            broadcast_space,
            rules,
        )
        return texts.mapInArrow(search, _LEAK_SCHEMA).distinct()
    num_tiles = (
        math.ceil(
            _HASH_BYTES * space.rarity.words / (_DOCUMENT_BLOCKS * rules.block_bytes)
        )
        or 1
    )
    return (
        _partition_by_tile(texts, hashed_items, num_tiles)
        .mapInArrow(partial(_search_tile, broadcast_space, rules), _LEAK_SCHEMA)
        .distinct()
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    answer = benchmark["answer"] if "answer" in benchmark.columns else lit(None)
    return benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()


def _hash_items(items: DataFrame) -> DataFrame:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words, answer = (
                tokenize_multilingual(batch[name]).hashed().as_lists()
                for name in ("text", "answer")
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"], "words": words, "answer": answer}
            )

    return items.mapInArrow(
        hash_words, "item_id long, words array<long>, answer array<long>"
    )


def _search_item_block(
    items: Callable[[], pa.Table],
    space: Callable[[], LatentSpace],
    rules: LeakRules,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(ItemIndex(items(), space(), rules).leaks, rebatch_by_size(batches))


def _partition_by_tile(
    texts: DataFrame, hashed_items: DataFrame, num_tiles: int
) -> DataFrame:
    """Hash-partition the documents into tiles and replicate all items to each tile, sorted after its documents."""
    tiled_texts = (
        texts.where("text <> ''")
        .distinct()
        .selectExpr("*", f"int(pmod(xxhash64(key), {num_tiles})) AS tile")
    )
    combined = tiled_texts.unionByName(
        hashed_items.selectExpr("*", f"explode(sequence(0, {num_tiles - 1})) AS tile"),
        True,
    )
    return combined.repartitionById(num_tiles, "tile").sortWithinPartitions(
        col("text").isNull()
    )


def _search_tile(
    shared: Callable[[], LatentSpace],
    rules: LeakRules,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    space = shared()
    document_batches = []
    item_block = []

    def search_block() -> Iterator[pa.RecordBatch]:
        return map(
            ItemIndex(pa.Table.from_batches(item_block), space, rules).leaks,
            rebatch_by_size(document_batches),
        )

    for batch in batches:
        if batch["text"].null_count < len(batch):
            document_batches.append(batch.filter(batch["text"].is_valid()))
        if batch["text"].null_count:
            item_block.append(batch.filter(batch["text"].is_null()))
        if sum(item_batch.nbytes for item_batch in item_block) >= rules.block_bytes:
            yield from search_block()
            item_block.clear()
    if item_block:
        yield from search_block()


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    lsa: LsaConfig = LsaConfig(),
) -> DataFrame:
    """Return doc_id, contaminated, the item_ids from `find_leaks` and the maximum share for each row of `documents`."""
    leaks = find_leaks(documents, benchmark, rules, lsa).groupBy("key")
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("share").alias("share"),
    )
    flagged = documents.select(document_key(documents).alias("key")).join(
        broadcast_if_small(leaks), "key", "left"
    )
    return flagged.selectExpr(
        "key.doc_id",
        "share IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "share",
    ).fillna(0.0, "share")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    lsa: LsaConfig = LsaConfig(),
) -> DataFrame:
    """Return the rows of `documents` with no match from `find_leaks`, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, rules, lsa))


def classify_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Classify each distinct benchmark item by whether a verbatim copy of it indicates a leak.

    Returns item_id, the word count (`words`), the information content in this corpus (`bits`) and the category
    (`standing`). A copy of a `telling` item is a leak on its own, a `needs_answer` item also requires its answer, and
    a `too_common` item, including one without words, cannot be assessed.
    """
    broadcast_frequencies = broadcast_value(
        documents.sparkSession, count_word_frequencies(documents)
    )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = broadcast_frequencies()
        for batch in batches:
            texts = Words.from_lists(batch["words"])
            answers = Words.from_lists(batch["answer"])
            categories = np.array(ITEM_CATEGORIES)[
                classify_items(texts, answers, frequencies, rules)
            ]
            columns = {
                "words": texts.counts,
                "bits": frequencies.bits_per_text(texts),
                "standing": categories,
            }
            yield pa.record_batch({"item_id": batch["item_id"], **columns})

    schema = "item_id long, words long, bits double, standing string"
    return _hash_items(_deduplicate_items(benchmark)).mapInArrow(
        classify_batches, schema
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    rules: LeakRules = LeakRules(),
    lsa: LsaConfig = LsaConfig(),
) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    documents, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark, rules, lsa)


def benchmark_standings(
    spark: SparkSession, data_dir: DataLocation, *, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Report whether each benchmark item is distinctive enough to indicate a leak or too common to assess."""
    return classify_benchmark_items(
        *(read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")),
        rules,
    )
