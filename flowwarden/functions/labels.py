"""Normalize traffic labels and map them to training classes and roles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from flowwarden.functions.common import let
from flowwarden.functions.text import trim

BENIGN = "BENIGN"

# Attack types excluded from training, used to evaluate detection of unseen attacks.
HELD_OUT_LABELS = ("DoS slowloris", "DoS Slowhttptest", "Bot")

# Web attack types. Captures use inconsistent separators between "Web Attack" and the type.
WEB_ATTACK_KINDS = ("Brute Force", "XSS", "SQL Injection")


def _normalize_label(raw: Column) -> Column:
    label = trim(raw)
    for kind in WEB_ATTACK_KINDS:
        label = regexp_replace(
            label, f"(?id)Web Attack.*{kind}", f"Web Attack - {kind}"
        )
    return label


def clean_label(raw: Column) -> Column:
    """Trim the label and normalize web attack spellings. Other labels keep their original case."""
    # `let` keeps the regexes out of codegen; with the 34 features, the generated code would be too large to compile.
    return when(raw == BENIGN, raw).otherwise(let(raw, _normalize_label))


def binary_class(label: Column) -> Column:
    """Return 0 for benign traffic and 1 for any other label."""
    return (label != BENIGN).cast("int")


def training_role(
    label: Column, held_out_labels: Sequence[str] = HELD_OUT_LABELS
) -> Column:
    """Classify a label as `benign`, `held_out` (used for evaluation only) or `known`."""
    return (
        when(label == BENIGN, "benign")
        .when(label.isin(list(held_out_labels)), "held_out")
        .otherwise("known")
    )
