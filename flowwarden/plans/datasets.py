"""Jobs that build train and test sets from labeled captures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from flowwarden.features import FEATURE_COLUMNS, FEATURE_NAMES
from flowwarden.functions.labels import HELD_OUT_LABELS
from flowwarden.functions.vectors import expand_features
from flowwarden.models.scaler import SCALER_FILE, fit_scaler
from flowwarden.operators import captures, labeled
from flowwarden.operators.labeled import build_labeled_samples
from flowwarden.operators.splits import (
    SplitSettings,
    draw,
    in_training_order,
    with_exact_split,
    with_stable_split,
)
from flowwarden.session import (
    create_local_dataframe,
    materialize,
    ensure_min_partitions,
    run_concurrently,
)
from flowwarden.sources.folders import Location, VersionedOutput, resolve_output_folder
from flowwarden.sources.schemas import FEATURES_SCHEMA
from flowwarden.sources.tables import (
    DataLocation,
    read_labeled_flows,
    read_samples,
    read_table,
)
from flowwarden.sources.text_files import read_lines

CAPTURE_ENCODING = "ISO-8859-1"

_FILTERED_SCHEMA = f"file_id bigint, line_no bigint, label string, dataset string, {FEATURES_SCHEMA}, sample_id bigint"
_TRAINING_SET_SCHEMA = (
    f"{FEATURES_SCHEMA}, Label string, y int, sample_id bigint, split string"
)


def read_capture_lines(
    spark: SparkSession, data_dir: DataLocation, capture_folder: str | None
) -> DataFrame:
    """Read lines from the CSV files in `capture_folder` if given, otherwise from the `capture_lines` table."""
    if capture_folder:
        return read_lines(spark, [capture_folder], CAPTURE_ENCODING)
    return read_table(spark, data_dir, "capture_lines")


def capture_header_check(
    spark: SparkSession, data_dir: DataLocation, *, capture_folder: str | None = None
) -> DataFrame:
    """Validate that each capture file has the label column and all 34 features before training."""
    return captures.validate_headers(
        read_capture_lines(spark, data_dir, capture_folder)
    ).select(
        "file_id",
        "header_fields",
        "repeated_names",
        "data_lines",
        "has_label",
        "missing_features",
        "usable",
    )


def capture_file_counts(
    spark: SparkSession, data_dir: DataLocation, *, capture_folder: str | None = None
) -> DataFrame:
    """Count benign, attack and unlabeled rows, per file and in total, for capture files with a label column."""
    lines = read_capture_lines(spark, data_dir, capture_folder)
    labeled_files = materialize(captures.validate_headers(lines).where("has_label"))
    return captures.count_rows_per_file(
        captures.parse_capture_rows(lines, labeled_files), labeled_files
    )


def write_filtered_captures(
    lines: DataFrame, target: Location, need_all_features: bool
) -> None:
    """Write the cleaned `flows` partitioned into benign and attack, plus rejected files, quarantined rows and counts.

    `flows` has the columns of a `labeled_flows` table, so downstream jobs can read it as one.
    """
    headers = materialize(captures.validate_headers(lines))
    is_accepted = col("usable" if need_all_features else "has_label")
    rows = captures.parse_capture_rows(
        ensure_min_partitions(lines, "file_id", "line_no"), headers.where(is_accepted)
    )
    unlabeled = rows.where("dataset = 'unlabelled'")
    reports = {
        "rejected_files": headers.where(~is_accepted).select(
            "file_id", "has_label", "missing_features", "header"
        ),
        "quarantine": unlabeled.selectExpr(
            "file_id", "line_no", "line", "dataset AS reason"
        ),
    }
    if "path" in lines.columns:
        reports["file_paths"] = lines.select("file_id", "path").distinct()
    flows = expand_features(rows.where("dataset <> 'unlabelled'").drop("line"))
    flows = flows.withColumn("sample_id", xxhash64("file_id", "line_no"))
    run_concurrently(
        target.spark,
        lambda: flows.write.partitionBy("dataset").parquet((target / "flows").path),
        lambda: target.write_tables(reports),
    )

    written_flows = read_filtered_captures(target)
    quarantined = (target / "quarantine").read("file_id bigint, reason string")
    all_rows = written_flows.select("file_id", "dataset").union(quarantined)
    target.write_tables(
        {
            "file_counts": captures.count_rows_per_file(
                all_rows, headers.where(is_accepted)
            ),
            "attack_counts": written_flows.where("dataset = 'attack'")
            .groupBy("label")
            .count(),
        }
    )


def read_filtered_captures(target: Location) -> DataFrame:
    """Read the benign and attack flows written by `write_filtered_captures`."""
    return (target / "flows").read(_FILTERED_SCHEMA)


def _write_csv(flows: DataFrame, target: Location) -> None:
    """Write flows as CSV, using the original capture feature names in the header."""
    flows.withColumnsRenamed(dict(zip(FEATURE_COLUMNS, FEATURE_NAMES))).write.csv(
        target.path, header=True, escape='"'
    )


def filter_capture_files(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    capture_folder: str | None = None,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Clean the column names, labels and numeric values of labeled CSV captures, and write benign and attack datasets.

    Files without a label column are rejected and reported, and unlabeled rows are quarantined. If `csv` is set,
    both datasets are also written as UTF-8 CSV with a header.
    """
    target = VersionedOutput(
        resolve_output_folder(spark, output, "filter_capture_files")
    ).following()
    with target.publishing() as staging:
        write_filtered_captures(
            read_capture_lines(spark, data_dir, capture_folder),
            staging,
            need_all_features=False,
        )
        for dataset in ("benign", "attack") if csv else ():
            flows = read_filtered_captures(staging).where(col("dataset") == dataset)
            _write_csv(
                flows.select(*FEATURE_COLUMNS, col("label").alias("Label")),
                staging / f"{dataset}_csv",
            )
    return read_filtered_captures(target).drop("sample_id")


def label_spellings(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    held_out: tuple[str, ...] = HELD_OUT_LABELS,
) -> DataFrame:
    """Map each raw label variant to its normalized label, class and training role."""
    return labeled.summarize_raw_labels(read_labeled_flows(spark, data_dir), held_out)


def attack_label_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count attacks by normalized label to identify types that are too rare to train or test on."""
    return labeled.count_attacks_by_label(read_labeled_flows(spark, data_dir))


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    percents: tuple[int, ...] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Profile the heavy-tailed features of benign and attack flows using approximate percentiles."""
    return labeled.estimate_feature_quantiles(read_samples(spark, data_dir), percents)


def stratified_holdout_split(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Compute an exact, reproducible train/test split stratified by label. All held-out attacks go to the test set."""
    return with_exact_split(read_samples(spark, data_dir), split).select(
        "sample_id", "label", "y", "split"
    )


def stable_random_split(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Split labeled flows in approximately the requested ratio, keeping assignments stable as flows are added."""
    return with_stable_split(read_samples(spark, data_dir), split).select(
        "sample_id", "label", "y", "split"
    )


def shuffle_with_validation_tail(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    seed: int = 42,
    batch_size: int = 256,
) -> DataFrame:
    """Write labeled flows in a seeded random order with batch numbers, reserving the last 20% for validation."""
    ordered = expand_features(
        in_training_order(read_samples(spark, data_dir), seed, batch_size)
    )
    target = VersionedOutput(
        resolve_output_folder(spark, output, "shuffle_with_validation_tail")
    ).following()
    with target.publishing() as staging:
        ordered.write.parquet(staging.path)
    return target.read(ordered.schema).select(
        "row_no", "sample_id", "y", "role", "batch_no"
    )


def scaler_fit(
    spark: SparkSession, data_dir: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Fit the standard scaler on all labeled flows, write it as JSON, and return the stored parameters."""
    scaler, sample_count = fit_scaler(read_samples(spark, data_dir))
    rows = []
    if sample_count:
        target = VersionedOutput(
            resolve_output_folder(spark, output, "scaler_fit")
        ).following()
        with target.publishing() as staging:
            (staging / SCALER_FILE).write_json(scaler.to_document())
        params = (target / SCALER_FILE).read_json()
        entries = enumerate(
            zip(params["feature_names"], params["mean_"], params["scale_"]), 1
        )
        rows = [
            (feature_no, name, sample_count, mean, scale)
            for feature_no, (name, mean, scale) in entries
        ]
    return create_local_dataframe(
        spark,
        rows,
        "feature_no int, feature string, samples bigint, mean double, scale double",
    )


def write_training_sets(
    samples: DataFrame, target: Location, split: SplitSettings, csv: bool = False
) -> None:
    """Write the shuffled `sets`, partitioned into train and test, and a scaler fitted on the train split.

    Each set has the columns of a `labeled_flows` table, so downstream jobs can read it as one.
    """
    shuffle_key = draw(split.seed, "order")
    split_df = with_exact_split(samples, split).selectExpr(
        "features", "label AS Label", "y", "sample_id", "split"
    )
    shuffled = (
        expand_features(split_df)
        .repartition(shuffle_key)
        .sortWithinPartitions("split", shuffle_key)
    )
    shuffled.write.partitionBy("split").parquet((target / "sets").path)

    scaler, _ = fit_scaler(build_labeled_samples(read_training_set(target, "train")))
    (target / SCALER_FILE).write_json(scaler.to_document())
    for split_name in ("train", "test") if csv else ():
        _write_csv(
            read_training_set(target, split_name).drop("sample_id", "split"),
            target / f"{split_name}_csv",
        )


def read_training_set(target: Location, *split_names: str) -> DataFrame:
    """Read the given splits (`train`, `test`) written by `write_training_sets`."""
    return (
        (target / "sets")
        .read(_TRAINING_SET_SCHEMA)
        .where(col("split").isin(*split_names))
    )


def build_training_set(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    split: SplitSettings = SplitSettings(),
    csv: bool = False,
) -> DataFrame:
    """Write train and test sets with held-out attacks, fit the scaler on the train split, and report class balance.

    Unlabeled flows are quarantined. If `csv` is set, both sets are also written as CSV with a header.
    """
    flows = read_labeled_flows(spark, data_dir)
    target = VersionedOutput(
        resolve_output_folder(spark, output, "build_training_set")
    ).following()
    with target.publishing() as staging:
        run_concurrently(
            spark,
            lambda: write_training_sets(
                build_labeled_samples(flows), staging, split, csv
            ),
            lambda: labeled.filter_unlabeled_flows(flows).write.parquet(
                (staging / "quarantine").path
            ),
        )
    split_df = read_training_set(target, "train", "test")
    counts = split_df.groupBy("split", col("Label").alias("label"), "y").agg(
        count("*").alias("flows")
    )
    return counts.withColumn(
        "class_flows", F.sum("flows").over(Window.partitionBy("split", "y"))
    )
