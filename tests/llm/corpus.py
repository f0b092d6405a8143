"""Helpers for building small test corpora. All words, insults and benchmark items are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowwarden.llm.tables import CORPUS_TABLES
from flowwarden.session import arrow_schema, create_local_dataframe

_SYLLABLES = "ba de fi go hu ja ke li mo nu pé ra si to ü".split()
WORDS = [
    first + second + third
    for third in ("", *_SYLLABLES)
    for first in _SYLLABLES
    for second in _SYLLABLES
]
_CUMULATIVE_ZIPF = [
    sum(1 / rank for rank in range(3, stop + 3)) for stop in range(1, len(WORDS) + 1)
]
INSULTS = ["zorgwit", "zorgwits", "quaxbrain", "vexclod"]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "size",
        "score",
        "shard",
        "slot",
        "node",
        "root",
        "component_id",
        "kept",
        "col",
        "whole",
        "cutoff",
    ),
    *(
        "entry",
        "rows",
        "filled",
        "target",
        "sections",
        "shared",
        "part",
        "vector",
        "row",
        "row_no",
        "a.b",
    ),
)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural-language frequencies."""
    return rng.choices(WORDS, cum_weights=_CUMULATIVE_ZIPF, k=num_words)


def inserted(
    rng: random.Random, words: Sequence[str], extra_words: Sequence[str]
) -> list[str]:
    """Return `words` with `extra_words` inserted at a random position."""
    position = rng.randrange(len(words) + 1)
    return [*words[:position], *extra_words, *words[position:]]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of doc_id, text and optionally source."""
    return create_local_dataframe(
        spark, list(rows), "doc_id long, text string, source string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal `mine` for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write tables to a data folder as Parquet. Missing trailing columns are filled with nulls."""
    for name, rows in tables.items():
        schema = arrow_schema(CORPUS_TABLES[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_duckdb_query(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in a data folder and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return sorted(connection.execute(query).fetchall())


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
