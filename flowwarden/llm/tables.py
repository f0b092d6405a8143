"""Corpus table schemas and helpers for joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from flowwarden.operators.joins import bloom_filter_join
from flowwarden.sources.tables import DataLocation, get_table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string, answer string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: DataLocation, table: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files, such as a benchmark's `answer`, are null."""
    return spark.read.schema(CORPUS_TABLES[table]).parquet(
        get_table_path(data_dir, table)
    )


def document_key(documents: DataFrame) -> Column:
    """Build a non-null join key from doc_id and a text hash, distinguishing texts with duplicate or null ids."""
    return struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose `document_key` matches a `key` in `excluded_keys`, preserving all columns."""
    return bloom_filter_join(
        documents,
        document_key(documents),
        excluded_keys.select("key").distinct(),
        "left_anti",
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def select_joined_columns(
    joined: DataFrame, input_df: DataFrame, **new_columns: Column
) -> DataFrame:
    """Select the columns of `input_df` plus `new_columns` from a join, prefixing conflicting inputs with `input_`."""
    used_names = {*new_columns, *map(str.lower, input_df.columns)}

    def resolve_column(name: str) -> Column:
        column = input_df[f"`{name.replace('`', '``')}`"]
        if name.lower() not in new_columns:
            return column
        while name.lower() in used_names:
            name = f"input_{name}"
        return column.alias(name)

    return joined.select(
        *map(resolve_column, input_df.columns),
        *(value.alias(name) for name, value in new_columns.items()),
    )
