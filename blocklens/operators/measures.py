"""Smell measures: one number per smell and project, and long (one row per smell) layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.catalog import CLONE_PARTS, DENSITY_SMELLS, SMELLS
from blocklens.functions.scalars import absolute, density, present


def with_measures(df: DataFrame, smells: tuple[str, ...] = SMELLS) -> DataFrame:
    """Replace smell counts by measures: count per bloc for density smells (0.0 for a
    null or zero count), the raw count for the others (null kept); add DC_same and
    DC_inter per bloc under the density rule."""
    exprs = {}
    for s in smells:
        exprs[s] = density(s, "bloc") if s in DENSITY_SMELLS else absolute(s)
    for part in CLONE_PARTS:
        if part in df.columns:
            exprs[part] = density(part, "bloc")
    return df.withColumns(exprs)


def with_distinct_smells(df: DataFrame, smells: tuple[str, ...] = SMELLS, name: str = "n_smells") -> DataFrame:
    """Number of smells whose measure is above zero; a null measure counts as absent."""
    total = F.lit(0)
    for s in smells:
        total = total + present(s)
    return df.withColumn(name, total.cast("int"))


def to_long(df: DataFrame, ids: list[str], measures: list[str] | tuple[str, ...], name: str = "smell", value: str = "value") -> DataFrame:
    """One row per (ids..., measure) with the measure as a double.  Nulls are kept."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(ids, list(measures), name, value)
