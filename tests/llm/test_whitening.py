"""Test whitening against dense decompositions of the full matrix."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from flowwarden.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    shifted_cholesky,
    solve_triangular,
    whiten_embeddings,
    whitened_embeddings,
    whitening_report,
)
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    with_conflicting_columns,
    write_corpus,
)


def make_embeddings_df(spark, vectors):
    rows = [
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in enumerate(vectors)
    ]
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def make_matrix_with_singular_values(
    singular_values: np.ndarray, num_rows: int = 400
) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((num_rows, len(singular_values)))
    return (
        np.linalg.qr(noise - noise.mean(axis=0)).Q
        * singular_values
        @ np.linalg.qr(rng.random((len(singular_values),) * 2)).Q
    )


def assert_valid_report(report_df, rows: list[tuple]) -> None:
    valid_rows = [
        (i, v)
        for i, v in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    dim = max(len(vector) for _, vector in valid_rows)
    n = len(valid_rows)
    x = np.array(
        [
            [math.floor(1024 * c) + 100_000 for c in [*v, *[0] * (dim - len(v))]]
            for _, v in valid_rows
        ]
    )
    centered = x - x.mean(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centered.T @ centered / n)
    )
    actual = report_df.orderBy("vec_id", "component").toPandas()
    num_components = min(8, dim)
    assert actual.vec_id.tolist() == [
        vec_id for vec_id, _ in valid_rows for _ in range(num_components)
    ]
    assert actual.component.tolist() == [*range(1, num_components + 1)] * n and set(
        actual.n
    ) == {n}
    assert (
        actual.deviation.tolist()
        == np.repeat(
            ((n * x - x.sum(axis=0)) ** 2).sum(axis=1), num_components
        ).tolist()
    )
    whitened = actual.whitened.to_numpy().reshape(n, -1)
    expected = (centered @ eigenvectors / np.sqrt(eigenvalues))[:, :num_components]
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained,
        np.tile(eigenvalues[:num_components] / eigenvalues.sum(), n),
        rtol=1e-12,
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-12


def test_sample_report_matches_eigendecomposition(spark, sample_data):
    table = pq.read_table(f"{sample_data}/embeddings.parquet").sort_by("vec_id")
    report_df = whitening_report(spark, sample_data)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_valid_report(
        report_df,
        list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())),
    )


def test_report_excludes_invalid_vectors_and_pads_short_ones(
    spark, as_if_large, tmp_path
):
    vectors = np.random.default_rng(1).standard_normal((90, 5)).tolist()
    vectors += [
        None,
        [1.0, None],
        [math.nan] * 5,
        [0, 0, -math.inf],
        [],
        [0.5],
        vectors[0],
        vectors[0],
    ]
    rows = list(enumerate(vectors))
    assert_valid_report(
        whitening_report(spark, write_corpus(tmp_path, embeddings=rows)), rows
    )


def test_is_valid_vector_requires_all_entries_finite(spark):
    entries = [0.0, 1e308, None, math.nan, -math.nan, math.inf, -math.inf]
    vectors = [None, [], *([first, second] for first in entries for second in entries)]
    actual = (
        make_embeddings_df(spark, vectors)
        .orderBy("vec_id")
        .select(is_valid_vector(col("embedding")))
        .collect()
    )
    expected = [
        v is not None and all(c is not None and math.isfinite(c) for c in v)
        for v in vectors
    ]
    assert [is_valid for (is_valid,) in actual] == expected


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    report_df = whitening_report(
        spark, write_corpus(tmp_path, embeddings=[(1, [1e30, 0.0]), (2, [0.0, 0.0])])
    )
    assert [
        (row.deviation, round(abs(row.whitened), 9)) for row in report_df.collect()
    ] == [(None, 1.0)] * 2


def test_preserves_small_singular_values_lost_by_covariance_method(spark, as_if_large):
    singular_values = np.logspace(0, -11, 12)
    matrix = make_matrix_with_singular_values(singular_values)
    assert (
        abs(
            np.sqrt(abs(np.linalg.eigvalsh(matrix.T @ matrix))).min()
            / singular_values[-1]
            - 1
        )
        > 1
    )
    embeddings_df = make_embeddings_df(spark, matrix)
    model = fit_whitening(embeddings_df)
    np.testing.assert_allclose(
        model.deviations * np.sqrt(len(matrix)), singular_values, rtol=1e-4
    )
    assert identity_error(whiten_embeddings(embeddings_df, model), 12) < 1e-4


@pytest.mark.parametrize("size", [1e-200, 1.0, 1e200])
def test_constant_and_linearly_dependent_dimensions_add_no_components(spark, size):
    base = np.random.default_rng(2).standard_normal((200, 3))
    matrix = (
        np.column_stack(
            (
                base,
                base[:, 0],
                base[:, 1] - base[:, 2],
                np.full(200, 0.1),
                np.zeros(200),
            )
        )
        * size
    )
    embeddings_df = make_embeddings_df(spark, matrix)
    model = fit_whitening(embeddings_df)
    assert len(model.components) == 3 and model.explained.sum() == pytest.approx(1)
    assert identity_error(whiten_embeddings(embeddings_df, model), 3) < 1e-12


def test_equal_variances_produce_orthogonal_basis(spark):
    model = fit_whitening(make_embeddings_df(spark, np.vstack((np.eye(4), -np.eye(4)))))
    np.testing.assert_allclose(
        model.components @ model.components.T, np.eye(4), atol=1e-14
    )
    np.testing.assert_allclose(model.deviations, 0.5)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.0, 0.0]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    corpus_dir = write_corpus(tmp_path, embeddings=list(enumerate(vectors)))
    assert whitening_report(spark, corpus_dir).collect() == []
    whitened = [
        row.whitened for row in whitened_embeddings(spark, corpus_dir).collect()
    ]
    assert whitened == [None if vector is None else [] for vector in vectors]


def test_model_transforms_unseen_rows_and_preserves_columns(spark):
    model = fit_whitening(
        with_conflicting_columns(make_embeddings_df(spark, [[1.0, 5.0], [5.0, 5.0]]))
    )
    unseen_df = with_conflicting_columns(
        make_embeddings_df(spark, [[7.0, 0.0, 9.0], [], None, [math.nan]])
    )
    rows = (
        whiten_embeddings(unseen_df.withColumn("whitened", lit("old")), model)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.whitened for row in rows] == [
        pytest.approx([2]),
        pytest.approx([-1.5]),
        None,
        None,
    ]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def test_shifted_cholesky_factors_singular_matrix_and_triangular_solve_round_trips():
    matrix = make_matrix_with_singular_values(np.array([1, 1e-3, 1e-9, 0, 0]))
    factor = shifted_cholesky(matrix.T @ matrix, len(matrix))
    assert np.array_equal(factor, np.triu(factor)) and factor.diagonal().min() > 0
    np.testing.assert_allclose(
        solve_triangular(matrix, factor) @ factor, matrix, atol=1e-15
    )
