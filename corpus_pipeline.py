"""Build training shards from raw documents: remove toxic text, near-duplicates and benchmark leaks, then mix and shard.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`. DATA_DIR contains the tables `documents`, `labels` and
`benchmark`, and OUTPUT is created with one subdirectory per shard.

Each stage reads the output of the previous stage and preserves all input columns, regardless of their names.
Empty input produces empty output, and long texts are evaluated without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowwarden.llm.decontamination import drop_contaminated
from flowwarden.llm.mixing import assign_cyclic_weights, mix_documents
from flowwarden.llm.near_duplicates import drop_near_duplicates
from flowwarden.llm.sharding import assign_shards, write_shards
from flowwarden.llm.tables import read_corpus
from flowwarden.llm.toxicity import drop_toxic, train_toxicity_model
from flowwarden.session import build_session, new_work_path
from flowwarden.sources.tables import get_table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model trained on the labeled data in `sf_dir`.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    model = train_toxicity_model(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 75% five-word shingle similarity, keeping one row with the lowest doc_id per cluster.

    Null and blank texts never count as duplicates. A row with a null id is kept only if no duplicate has an id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`, verbatim or paraphrased.

    Matching depends only on the text, so duplicate rows are kept or dropped together, and ties between matches have
    no effect. Null and empty texts are kept, and an item made up of a few common words removes nothing.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to source weights 1, 2, 3 and so on, capped at three epochs per source.

    An upsampled document yields identical rows. A null source is treated as a separate source, null and empty texts
    count as zero words, and rows with the same or a null id are sampled together. Tied sources are treated equally.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's size, its shard (one of eight, balanced by bytes), and its slot within that shard.

    Identical texts go to the same shard, and null text is treated as empty. Duplicate rows get separate slots spread
    across the shard. An input column that collides with one of the three names is renamed, e.g. to `input_size`.
    """
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared work directory."""
    work_dir = new_work_path(spark, "corpus")
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data_dir), options.output)
