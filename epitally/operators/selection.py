"""Row selection: exact equality and list filters, and fanning a table out by value.

All comparisons are exact and case-sensitive, and NULL never matches. Filters are
plain ``where`` clauses on raw columns, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _has_column(df: DataFrame, column: str) -> bool:
    return column.lower() in {f.name.lower() for f in df.schema.fields}


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``, all columns kept.

    A missing column matches nothing: the result is empty with ``df``'s schema.
    """
    if not _has_column(df, column):
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values``, all columns kept."""
    values = list(values)
    if not values or not _has_column(df, column):
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def split_by_value(df: DataFrame, column: str, values: Iterable) -> dict:
    """One lazily filtered branch per value: ``{value: rows with column == value}``.

    Branches are independent filters over the same input; nothing is shuffled.
    """
    return {v: filter_equals(df, column, v) for v in values}


def tag_branches(df: DataFrame, column: str, values: Iterable, tag: str = "branch") -> DataFrame:
    """All branches of :func:`split_by_value` as one table, each row tagged by its value.

    Computed in one pass: a row's tag is its own value when that value is listed.
    """
    values = list(dict.fromkeys(values))
    if not values or not _has_column(df, column):
        return df.select(F.lit(None).cast("string").alias(tag), *df.columns).where(F.lit(False))
    return df.where(F.col(column).isin(values)).select(
        F.col(column).cast("string").alias(tag), *df.columns
    )


def project_columns(df: DataFrame, columns) -> DataFrame:
    """Select and rename columns: ``columns`` maps output name to input column (or is a list).

    A missing input column is an error, raised before anything runs.
    """
    mapping = dict(columns) if not isinstance(columns, (list, tuple)) else {c: c for c in columns}
    present = {f.name.lower() for f in df.schema.fields}
    for src in mapping.values():
        if isinstance(src, str) and src.lower() not in present:
            raise ValueError(f"input has no column {src!r}")
    return df.select(*[(F.col(s) if isinstance(s, str) else s).alias(n) for n, s in mapping.items()])


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A bounded preview: the first ``n`` rows, repeatable when ``order_by`` is given.

    With an order the plan is a top-n (each task keeps ``n`` rows), never a full sort.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
