"""Reference queries, in DuckDB SQL, that define each job's expected output under its default settings.

The jobs are optimized for scale and skew, while these queries are written to be easy to verify. Tests compare the two.
"""

from importlib.resources import files


def sql_statements() -> dict[str, str]:
    """Return the reference queries keyed by job name. Each query refers to the input tables by name."""
    folders = (
        files("flowwarden") / package / "sql" for package in ("plans", "streaming")
    )
    entries = sorted(
        (entry for folder in folders for entry in folder.iterdir()),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }
