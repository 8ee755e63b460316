"""Row-level cleansing transformations. None of them shuffles, drops or adds rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, split_part, when


def conform_columns(
    rows: DataFrame, names: Sequence[str], **sources: Column | str
) -> DataFrame:
    """Select `names` in order. Keyword arguments map an output name to its source column or expression."""
    columns = {
        name: col(source) if isinstance(source, str) else source
        for name, source in sources.items()
    }
    return rows.select(
        *[columns[name].alias(name) if name in columns else name for name in names]
    )


def flatten_struct(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    """Replace a struct column with its fields, adding `prefix` to each name. A null struct produces null fields."""
    fields = rows.schema[column].dataType.fieldNames()
    return rows.withColumns(
        {prefix + field: col(column)[field] for field in fields}
    ).drop(column)


def coalesce_columns(
    rows: DataFrame, fallbacks: Mapping[str, Column | str]
) -> DataFrame:
    """Coalesce each named column with its fallback to reconcile two record schemas."""
    return rows.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def fill_nulls_with_flag(
    rows: DataFrame, column: str, value: Any, flag: str, where: Column | None = None
) -> DataFrame:
    """Fill nulls in `column`, only in rows matching `where` if given, and mark filled rows in the `flag` column."""
    should_fill = (
        col(column).isNull()
        if where is None
        else col(column).isNull() & where.eqNullSafe(True)
    )
    return rows.withColumns(
        {
            column: when(should_fill, lit(value)).otherwise(col(column)),
            flag: should_fill,
        }
    )


def split_column(
    rows: DataFrame, column: str, separator: str, names: Sequence[str]
) -> DataFrame:
    """Add the leading parts of a delimited string as columns. Missing parts are '', and null input stays null."""
    parts = {
        name: split_part(column, lit(separator), lit(position))
        for position, name in enumerate(names, 1)
    }
    return rows.withColumns(parts)
