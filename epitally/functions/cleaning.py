"""Column expressions that clean raw report values.

The cleaning rules follow the record definition of the comparison job: a missing
year or count becomes 0 (``value or 0``) and an empty month or territory code
becomes NULL (``value or None``). Nothing is trimmed or case-folded, so ``'03'``
and ``'3'`` are different months and ``'gbr'`` is not ``'GBR'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: str | Column) -> Column:
    """NULL becomes 0; negatives and NaN are kept. Result is a BIGINT."""
    return F.coalesce(_col(c).cast("long"), F.lit(0).cast("long"))


def null_if_blank(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """An empty value becomes NULL: ``''`` for text, ``0`` for numbers.

    ``dtype`` is the column's type; text is assumed when it is not given.
    """
    if dtype is not None and isinstance(dtype, T.NumericType):
        return F.nullif(_col(c), F.lit(0))
    return F.nullif(_col(c), F.lit(""))


def cleaned_record_columns(df: DataFrame) -> dict[str, Column]:
    """The five fields of a cleaned record, keyed by name, for ``df``'s schema.

    A missing column raises, as the record requires all five.
    """
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    for name in ("year", "month", "country_territory_code", "cases", "deaths"):
        if name not in types:
            raise ValueError(f"input has no column {name!r}")
    return {
        "year": zero_if_null("year"),
        "month": null_if_blank("month", types["month"]),
        "country_territory_code": null_if_blank(
            "country_territory_code", types["country_territory_code"]
        ),
        "cases": zero_if_null("cases"),
        "deaths": zero_if_null("deaths"),
    }


def clean_records(df: DataFrame) -> DataFrame:
    """Project raw rows to the cleaned five-field record, one row per input row."""
    cols = cleaned_record_columns(df)
    return df.select(*[c.alias(n) for n, c in cols.items()])


def trimmed_upper(c: str | Column) -> Column:
    """Text with leading and trailing white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def normalized_code(c: str | Column = "country_territory_code") -> Column:
    """Territory code trimmed of white space and upper-cased; empty or NULL becomes NULL."""
    return F.nullif(trimmed_upper(c), F.lit(""))


def normalized_month(c: str | Column = "month") -> Column:
    """Month text with leading zeros dropped from an all-digit value; '' becomes NULL.

    ``'03'`` becomes ``'3'``; ``'0'`` and ``'00'`` become ``'0'``. Other text is kept.
    """
    m = _col(c)
    stripped = F.regexp_replace(m, r"^0+(?=[0-9])", "")
    return F.nullif(F.when(m.rlike(r"^[0-9]+$"), stripped).otherwise(m), F.lit(""))
