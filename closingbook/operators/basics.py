"""Projection, filtering and set operators named after the panel work they do."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

C = F.col


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the listed columns that exist; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_columns(df: DataFrame, cols: list[str] | None = None, numeric_only: bool = False,
                   exclude: list[str] | None = None) -> DataFrame:
    """Keep a list of columns, or every numeric column, minus exclusions, in schema order."""
    names = cols if cols is not None else [
        f.name for f in df.schema.fields if not numeric_only or isinstance(f.dataType, NumericType)]
    skip = set(exclude or [])
    return df.select(*[c for c in names if c not in skip])


def drop_null_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    return df.dropna(subset=subset)


def replace_infinite(df: DataFrame, cols: list[str], value: float | None = 0.0) -> DataFrame:
    """Both infinities become ``value`` (or null); NaN and finite values stay."""
    inf = float("inf")
    lit = F.lit(value).cast("double") if value is not None else F.lit(None).cast("double")
    return df.withColumns({c: F.when(C(c).isin(inf, -inf), lit).otherwise(C(c)) for c in cols})


def fill_constant(df: DataFrame, value: float, cols: list[str] | None = None) -> DataFrame:
    return df.fillna(value, subset=cols)


def polynomial_terms(cols: list[str], degree: int = 2) -> dict[str, Column]:
    """All monomials up to ``degree`` without the constant, named a, a_sq, a_x_b (degree 2)."""
    if degree != 2:
        raise ValueError("only degree 2 is named")
    out = {c: C(c) for c in cols}
    for a, b in itertools.combinations_with_replacement(cols, 2):
        out[f"{a}_sq" if a == b else f"{a}_x_{b}"] = C(a) * C(b)
    return out


def head_tail(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """First and last n rows in ``order``, tagged 'head' and 'tail' (two distributed top-n)."""
    head = df.orderBy(*order).limit(n).withColumn("end", F.lit("head"))
    tail = df.orderBy(*[C(c).desc() for c in order]).limit(n).withColumn("end", F.lit("tail"))
    return head.unionByName(tail)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from a batch reads as null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ordered_groups(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Distinct groups numbered 0.. in order of first appearance (one row per group)."""
    firsts = df.groupBy(group).agg(F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("rows"))
    # The ranking runs over the per-group summary, which has one row per group.
    return firsts.select(group, (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("group_index"),
                         "rows")


def indicator_labels(df: DataFrame, cols: list[str]) -> DataFrame:
    """0/1 indicator columns as text: 1 becomes the column's name and 0 becomes '-'."""
    return df.withColumns({c: F.when(C(c) == 1, F.lit(c)).when(C(c) == 0, F.lit("-")) for c in cols})


def apply_downcast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the storage types chosen for them (for example by ``downcast_numeric``)."""
    return df.withColumns({c: C(c).cast(t) for c, t in types.items() if c in df.columns})
