"""Output folders on any Hadoop file system, published atomically.

Output from earlier runs is never overwritten. Data is written to a hidden staging path and renamed
when complete, which requires the same atomic rename support as Spark's own streaming checkpoints.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowwarden.session import new_work_path, run_concurrently

_STAGING_FOLDER = "_drafts"


class Size(NamedTuple):
    files: int
    bytes: int


@dataclass
class Location:
    """A file or folder path. Use `location / name` to get a child location."""

    spark: SparkSession
    path: str
    _is_own: bool = field(default=False, init=False, repr=False, compare=False)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop(self) -> tuple[Any, Any]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def matching(self, pattern: str) -> list["Location"]:
        """List the entries under this folder that match a glob pattern."""
        fs, path = (self / pattern)._hadoop()
        if not (statuses := fs.globStatus(path)):
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\n")
        )
        return [Location(self.spark, entry) for entry in joined_paths.split("\n")]

    def numbers(self, name: str) -> list[int]:
        """Return the integer partition values of all `name=N` entries, in ascending order."""
        values = (
            entry.name.removeprefix(f"{name}=") for entry in self.matching(f"{name}=*")
        )
        return sorted(int(value) for value in values if value.isdecimal())

    def size(self) -> Size:
        """Return the recursive file count and total size in bytes."""
        fs, path = self._hadoop()
        summary = fs.getContentSummary(path)
        return Size(summary.getFileCount(), summary.getLength())

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path. If a schema is given, a missing table yields an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [self.path] if self.exists() else []
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*(f"`{name}`" for name in schema.names))
        )

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each DataFrame as a named Parquet table in this folder. The writes run concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(df.write.parquet, (self / name).path)
                for name, df in tables.items()
            ),
        )

    def read_json(self) -> Any:
        """Read a small JSON document from this path."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document to a new file at this path."""
        self.write_text([json.dumps(document, indent=2, ensure_ascii=False)])

    def write_text(self, chunks: Iterable[str]) -> None:
        """Stream text to a new file at this path without holding it all in memory."""
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            for batch in batched(chunks, 1000):
                stream.write("".join(batch).encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this folder if needed, so that readers see an empty table instead of a missing one."""
        fs, path = self._hadoop()
        fs.mkdirs(path)

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a hidden staging location, and atomically rename it to this path if the block succeeds."""
        staging = (
            Location(self.spark, self.path.rpartition("/")[0])
            / _STAGING_FOLDER
            / uuid.uuid4().hex
        )
        yield staging
        fs, path = self._hadoop()
        staging_path = staging._hadoop()[1]
        if not fs.exists(staging_path):
            fs.mkdirs(staging_path)
        if fs.exists(path) or not fs.rename(staging_path, path):
            raise OSError(
                f"cannot publish {self.path}; is another job writing to the same output?"
            )
        self._is_own = True

    def discard(self) -> None:
        """Delete this folder. Raises ValueError unless it was published through this instance."""
        if not self._is_own:
            raise ValueError(f"{self.path} was not written by this run")
        fs, path = self._hadoop()
        fs.delete(path, True)


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Location:
    """Return a job's output folder: `output` if set, otherwise a new path in the cluster's shared folder."""
    return Location(
        spark, str(output).rstrip("/") if output else new_work_path(spark, job_name)
    )


@dataclass(frozen=True)
class VersionedOutput:
    """An output that is fully refreshed on each run. The `version=N` entry with the highest N is current."""

    folder: Location

    def current(self) -> Location | None:
        """Return the location of the latest version, or None if there is none."""
        versions = self.folder.numbers("version")
        return self.folder / f"version={versions[-1]}" if versions else None

    def following(self) -> Location:
        """Return the location at which to publish the next version."""
        return (
            self.folder
            / f"version={max(self.folder.numbers('version'), default=0) + 1}"
        )
