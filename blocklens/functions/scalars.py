"""Scalar column expressions.  All are native Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mastery_level(total: Column | str, width: int = 7) -> Column:
    """Mastery level of a creator score: ceiling(total / width), no upper clamp.

    0 gives 0, 1-7 give 1, 8-14 give 2, 15-21 give 3, 22-28 give 4; null stays null.
    """
    return F.ceil(_col(total).cast("double") / F.lit(float(width))).cast("int")


def size_level(bloc: Column | str, cuts: tuple[float, float] = (300.0, 1000.0), closed_bounds: bool = False) -> Column:
    """Project size level: 'small' below the first cut, 'medium' strictly between the
    cuts, otherwise 'large' (so a bloc equal to the first cut is 'large').

    ``closed_bounds=True`` makes the first cut itself 'medium'.  A null or NaN bloc
    gives null.
    """
    b = _col(bloc)
    low, high = float(cuts[0]), float(cuts[1])
    lower_ok = (b >= F.lit(low)) if closed_bounds else (b > F.lit(low))
    return (
        F.when(b.isNull() | F.isnan(b), F.lit(None).cast("string"))
        .when(b < F.lit(low), F.lit("small"))
        .when(lower_ok & (b < F.lit(high)), F.lit("medium"))
        .otherwise(F.lit("large"))
    )


def density(count: Column | str, size: Column | str) -> Column:
    """Count per block; a null or zero count gives 0.0."""
    c = _col(count)
    return F.when(F.coalesce(c, F.lit(0)) == 0, F.lit(0.0)).otherwise(F.try_divide(c.cast("double"), _col(size)))


def absolute(count: Column | str) -> Column:
    """A raw count, null kept."""
    return _col(count).cast("bigint")


def present(measure: Column | str) -> Column:
    """1 when the measure is above zero, else 0 (null gives 0)."""
    return F.when(_col(measure) > 0, F.lit(1)).otherwise(F.lit(0))


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def round2(value: Column | str) -> Column:
    """Round to two decimals, half to even on the exact double value."""
    return F.bround(_col(value), 2)


def pct_label(value: Column | str) -> Column:
    """A percentage label with exactly two decimals and a trailing '%', e.g. '12.34%'."""
    v = round2(value)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.format_string("%.2f%%", v))
