"""Scalar quantization and PCA, fitted on one set of vectors and applied to another."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.sql import aggregate, collect_sorted_list
from nearmark.operators.side_input import BlockTask, map_with_side_input
from nearmark.operators.statistics import centres, components
from nearmark.runtime import CheckpointedFrame, pin

VECTOR_KEYS = ["dataset", "vec_id"]
AXES_SCHEMA = "dataset string, axis int, learn_variance double, learn_share double, direction array<double>"
MIN_VARIANCE_RATIO = 1e-6


def fit_ranges(vectors: DataFrame) -> DataFrame:
    """Compute each component's minimum ``lo`` and maximum ``hi`` per dataset."""
    bounds = {
        "lo": collect_sorted_list("min_value", "component"),
        "hi": collect_sorted_list("max_value", "component"),
    }
    return aggregate(components(vectors), ["dataset"], **bounds)


class _QuantizeTask(BlockTask):
    def __init__(self, ranges: pa.Table):
        self._lo, self._hi = (
            arrow.to_matrix(ranges[bound]).astype(np.float64) for bound in ("lo", "hi")
        )

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        vectors = arrow.to_matrix(block["embedding"])
        width = np.where(self._hi > self._lo, self._hi - self._lo, np.inf)
        codes = (
            np.floor(255 * (vectors - self._lo) / width + 0.5)
            .clip(0, 255)
            .astype(np.int16)
        )
        n_out_of_range = ((vectors < self._lo) | (vectors > self._hi)).sum(
            axis=1, dtype=np.int32
        )
        return [
            arrow.select_and_append(
                block,
                VECTOR_KEYS,
                codes=arrow.to_list_array(codes),
                n_outside=n_out_of_range,
            )
        ]


def to_bytes(vectors: DataFrame, ranges: CheckpointedFrame) -> DataFrame:
    """Quantize each component to 0..255, clipping and counting out-of-range values."""
    schema = "dataset string, vec_id bigint, codes array<smallint>, n_outside int"
    return map_with_side_input(
        vectors.select(*VECTOR_KEYS, "embedding"), ranges, _QuantizeTask, schema
    )


class _CovarianceTask(BlockTask):
    """Computes one task's partial covariance matrix for a dataset, using the precomputed mean."""

    def __init__(self, mean_table: pa.Table):
        self._side = mean_table
        self._centre = arrow.to_matrix(mean_table["centre"])
        self._scatter = np.zeros((self._centre.size, self._centre.size))

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        deviations = arrow.to_matrix(block["embedding"]) - self._centre
        self._scatter += deviations.T @ deviations
        return ()

    def finish(self) -> Iterable[pa.RecordBatch]:
        i, j = np.tril_indices(len(self._scatter))
        partial_covariance = self._scatter[i, j] / self._side["n"][0].as_py()
        return [
            arrow.labelled(
                self._side, ["dataset"], i=i, j=j, covariance=partial_covariance
            )
        ]


def _compute_principal_axes(entries: pa.Table, n_axes: int) -> pa.Table:
    i = entries["i"].to_numpy()
    j = entries["j"].to_numpy()
    lower_triangle = np.zeros((i.max() + 1, i.max() + 1))
    lower_triangle[i, j] = entries["covariance"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(lower_triangle, UPLO="L")
    top_indices = np.flatnonzero(
        eigenvalues > MIN_VARIANCE_RATIO * lower_triangle.trace()
    )[::-1][:n_axes]
    axes = arrow.labelled(
        entries,
        ["dataset"],
        axis=np.arange(1, len(top_indices) + 1, dtype=np.int32),
        learn_variance=eigenvalues[top_indices],
        learn_share=eigenvalues[top_indices] / lower_triangle.trace(),
        direction=arrow.to_list_array(eigenvectors.T[top_indices]),
    )
    return pa.table(axes)


def fit_principal_axes(vectors: DataFrame, n_axes: int) -> DataFrame:
    """Compute the top principal axes of each dataset's distinct rows, each with the dataset's mean as ``centre``.

    Only the dim x dim covariance matrix is sent to a single task. Axes that explain no more
    than a millionth of the variance are dropped as noise.
    """
    vectors = pin(vectors.select("dataset", "embedding")).frame
    means = pin(centres(vectors).select("dataset", "n", "centre"))
    partial_covariances = map_with_side_input(
        vectors,
        means,
        _CovarianceTask,
        "dataset string, i bigint, j bigint, covariance double",
    )
    entries = aggregate(
        partial_covariances, ["dataset", "i", "j"], covariance="sum(covariance)"
    )
    axes = entries.groupBy("dataset").applyInArrow(
        lambda matrix: _compute_principal_axes(matrix, n_axes), AXES_SCHEMA
    )
    return axes.join(means.as_lookup().drop("n"), "dataset")


class _ProjectionTask(BlockTask):
    def __init__(self, axes: pa.Table):
        self._directions = arrow.to_matrix(axes.sort_by("axis")["direction"])
        self._centre = arrow.to_matrix(axes["centre"])[0]

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        coordinates = (
            arrow.to_matrix(block["embedding"]) - self._centre
        ) @ self._directions.T
        return [
            arrow.select_and_append(
                block, VECTOR_KEYS, coordinates=arrow.to_list_array(coordinates)
            )
        ]


def project_vectors(vectors: DataFrame, axes: CheckpointedFrame) -> DataFrame:
    """Project each vector onto its dataset's principal axes and return its ``coordinates``."""
    schema = "dataset string, vec_id bigint, coordinates array<double>"
    return map_with_side_input(
        vectors.select(*VECTOR_KEYS, "embedding"), axes, _ProjectionTask, schema
    )
