"""Brute-force reference queries in DuckDB SQL. Tests compare their results with the job output."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

NEAREST_EMBEDDINGS_SQL = (_SQL_DIR / "nearest_embeddings.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_DOCUMENTS_SQL = (_SQL_DIR / "near_duplicate_documents.sql").read_text(
    encoding="utf-8"
)
