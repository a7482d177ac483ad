"""Helpers for building column expressions over arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array, lambda _, index: index)


def zip_with_next(array: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(element, next_element)`` to each element. The last one is paired with null."""
    return let(
        array, lambda items: F.zip_with(items, F.slice(items, 2, F.size(items)), func)
    )


def nested_literal(value: list | dict, schema: str) -> Column:
    """Convert a nested Python value to a single literal. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def search_sorted(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` at or below ``value`` using binary search. Return 0 for null."""
    boundary_array = nested_literal(list(boundaries), "array<long>")

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(nested_literal(strides, "array<int>"), F.lit(0), advance)
