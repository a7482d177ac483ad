"""Sparse feature vectors, inside a task and as a column."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPARSE_VECTOR_SCHEMA = "columns array<int>, values array<float>"


class SparseVector(NamedTuple):
    """The distinct ``columns`` in which a vector is not zero, and its ``values`` there."""

    columns: np.ndarray
    values: np.ndarray


def sum_by_column(columns: np.ndarray, values: np.ndarray) -> SparseVector:
    """The vector that has, in each column, the sum of the values given for it."""
    distinct, which = np.unique(columns, return_inverse=True)
    return SparseVector(
        distinct.astype(np.int32), np.bincount(which, values).astype(np.float32)
    )


def sum_vectors(vectors: Iterable[SparseVector]) -> SparseVector:
    """The sum of one or more vectors."""
    return reduce(
        lambda one, other: sum_by_column(*map(np.concatenate, zip(one, other))), vectors
    )


def to_sparse_vectors(column: pa.ChunkedArray) -> list[SparseVector]:
    """A collected column of type ``SPARSE_VECTOR``, without copying its numbers."""
    return [
        SparseVector(row["columns"].values.to_numpy(), row["values"].values.to_numpy())
        for row in column
    ]
