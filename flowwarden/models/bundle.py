"""Model bundles: a scaler, a classifier and an optional forest, stored as one Parquet row."""

from dataclasses import dataclass, field
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from flowwarden.features import FEATURE_COUNT, FEATURE_NAMES
from flowwarden.functions.common import constant_array
from flowwarden.models.network import PARAMETER_SHAPES, unpack_weights
from flowwarden.models.scaler import Scaler
from flowwarden.session import create_local_dataframe
from flowwarden.sources.folders import Location, VersionedOutput
from flowwarden.sources.schemas import TABLE_SCHEMAS
from flowwarden.sources.tables import DataLocation, get_table_path

LIVE, CANDIDATE = "live", "candidate"
BUNDLE_CHECKS = ("names_ok", "scaler_ok", "network_ok", "forest_ok")


@dataclass(frozen=True)
class ModelBundle:
    """A validated bundle. `weights` is the classifier's flat parameter vector, and `forest` a list of node records."""

    name: str
    scaler: Scaler
    weights: np.ndarray
    forest: list[dict] = field(default_factory=list)


def _build_finite_array_check(expr: str, shape: tuple[int, ...]) -> str:
    """Build a SQL predicate checking that `expr` is a nested array of the given shape with only finite values."""
    if not shape:
        return f"abs({expr}) < double('inf')"
    element = f"element_{len(shape)}"
    return f"(size({expr}) = {shape[0]} AND forall({expr}, {element} -> {_build_finite_array_check(element, shape[1:])}))"


def _build_forest_check() -> str:
    """Build a SQL predicate that validates a forest. Node ids are packed into bigints so Spark uses hash lookups."""

    def pack_ids(nodes_expr: str, id_expr: str) -> str:
        return f"transform({nodes_expr}, n -> shiftleft(bigint(n.tree), 32) | ({id_expr} & 4294967295))"

    node_ids = pack_ids("forest", "n.node")
    split_nodes = "filter(forest, n -> n.feature IS NOT NULL)"
    required_ids = f"concat({pack_ids('forest', '0')}, {pack_ids(split_nodes, 'n.left_node')}, {pack_ids(split_nodes, 'n.right_node')})"
    return f"""
        size(array_distinct(array_compact({node_ids}))) = size(forest)
        AND size(array_except({required_ids}, {node_ids})) = 0
        AND forall({split_nodes}, n -> n.feature BETWEEN 1 AND {FEATURE_COUNT} AND n.threshold IS NOT NULL)"""


def validate_bundles(bundles: DataFrame) -> DataFrame:
    """Add the four `BUNDLE_CHECKS` columns, `has_forest` and `usable` to stored bundles."""
    scaler_check = " AND ".join(
        _build_finite_array_check(column, (FEATURE_COUNT,))
        for column in ("scaler_mean", "scaler_scale")
    )
    network_check = " AND ".join(
        _build_finite_array_check(column, shape)
        for column, shape in PARAMETER_SHAPES.items()
    )
    has_forest = "(size(forest) > 0) IS TRUE"
    validated_df = bundles.withColumns(
        {
            "names_ok": col("feature_names").eqNullSafe(
                constant_array(FEATURE_NAMES, "string")
            ),
            "scaler_ok": F.expr(f"({scaler_check}) IS TRUE"),
            "network_ok": F.expr(f"({network_check}) IS TRUE"),
            "has_forest": F.expr(has_forest),
            "forest_ok": F.expr(
                f"NOT ({has_forest}) OR ({_build_forest_check()}) IS TRUE"
            ),
        }
    )
    return validated_df.withColumn("usable", F.expr(" AND ".join(BUNDLE_CHECKS)))


def compute_bundle_sha256(spark: SparkSession, path: str) -> str:
    """Return the SHA-256 hex digest of the single data file at `path`, matching `sha256sum`."""
    digests = (
        spark.read.format("binaryFile").load(path).select(sha2("content", 256)).take(2)
    )
    if len(digests) != 1:
        raise ValueError(f"expected exactly one model file at {path}")
    return digests[0][0]


def load_bundle(
    spark: SparkSession, path: str, name: str, sha256: str | None = None
) -> ModelBundle:
    """Load a bundle by name. Raises `ValueError` if it fails validation or its checksum does not match `sha256`."""
    if sha256 and compute_bundle_sha256(spark, path) != sha256.lower():
        raise ValueError(
            f"the model file at {path} does not have the configured SHA-256"
        )
    bundles = (
        spark.read.schema(TABLE_SCHEMAS["model_bundles"])
        .parquet(path)
        .where(col("model_name") == name)
    )
    rows = validate_bundles(bundles).toArrow().to_pylist()
    if len(rows) != 1:
        raise ValueError(
            f"expected one model bundle called {name!r} at {path}, found {len(rows)}"
        )
    row = rows[0]
    if not row["usable"]:
        failed_checks = ", ".join(check for check in BUNDLE_CHECKS if not row[check])
        raise ValueError(
            f"model bundle {name!r} does not fit the {FEATURE_COUNT} features; failed checks: {failed_checks}"
        )
    weights = np.concatenate([row[column] for column in PARAMETER_SHAPES], axis=None)
    return ModelBundle(
        name,
        Scaler.of(row["scaler_mean"], row["scaler_scale"]),
        weights,
        row["forest"] or [],
    )


def save_bundle(bundle: ModelBundle, target: Location) -> None:
    """Write a bundle as a single-row Parquet table that `load_bundle` can read."""
    network_params = [param.tolist() for param in unpack_weights(bundle.weights)]
    row = (
        bundle.name,
        FEATURE_NAMES,
        bundle.scaler.mean,
        bundle.scaler.scale,
        *network_params,
        bundle.forest or None,
    )
    create_local_dataframe(
        target.spark, [row], TABLE_SCHEMAS["model_bundles"]
    ).write.parquet(target.path)


@dataclass(frozen=True)
class ModelReference:
    """A reference to the bundle a job uses for scoring: its name, path and expected SHA-256 checksum."""

    bundle: str = LIVE
    models: str | None = None
    sha256: str | None = None

    def load(self, spark: SparkSession, data_dir: DataLocation) -> ModelBundle:
        """Load and validate the bundle from `models`, defaulting to the `model_bundles` table in `data_dir`."""
        return load_bundle(
            spark,
            self.models or get_table_path(data_dir, "model_bundles"),
            self.bundle,
            self.sha256,
        )


def publish_bundle(bundle: ModelBundle, models: Location) -> ModelReference:
    """Publish a new bundle version to the model directory, and return a reference pinned to its checksum."""
    target = VersionedOutput(models / quote(bundle.name, safe="")).following()
    with target.publishing() as staging_dir:
        save_bundle(bundle, staging_dir)
    return ModelReference(
        bundle.name, target.path, compute_bundle_sha256(models.spark, target.path)
    )
