"""Helpers for selecting from and sorting arrays of structs without an explode and groupBy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)


def element_count(array: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0)).cast("bigint")


def first_by(array: str, order_field: str, field: str) -> Column:
    """Return `field` from the element with the lowest `order_field`, ignoring elements where either is null.

    Ties are broken by the smallest value, not by array position. Higher-order functions are slow, so a fast path
    avoids them in the common case where the minimum is unique and its `field` is non-null.
    """
    sort_keys = f"`{array}`.`{order_field}`"
    sort_key = f"e.`{order_field}`"
    value = f"e.`{field}`"
    has_unique_min = f"size(array_remove({sort_keys}, array_min({sort_keys}))) = size({sort_keys}) - 1"
    min_element = (
        f"get(`{array}`, int(array_position({sort_keys}, array_min({sort_keys}))) - 1)"
    )
    candidates = f"transform(`{array}`, e -> if(isnotnull({sort_key}) AND isnotnull({value}), ({sort_key}, {value} AS v), NULL))"
    return expr(
        f"coalesce(if({has_unique_min}, {min_element}.`{field}`, NULL), array_min({candidates}).v)"
    )


def sort_by(array: Column | str, fields: Sequence[str]) -> Column:
    """Sort the array by `fields` in ascending order, nulls last."""

    def with_sort_key(element: Column) -> Column:
        key = [
            part
            for field in fields
            for part in (element[field].isNull(), element[field])
        ]
        return struct(struct(*key).alias("key"), element.alias("element"))

    return sort_array(transform(array, with_sort_key))["element"]
