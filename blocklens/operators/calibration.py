"""Size-weighted calibration: weighted histograms, thresholds and exceedance shares.

Thresholds follow an integer rule.  For each group (a smell, possibly within a
segment) with total weight T over the whole cohort:

* B(v) is the total weight of rows holding the distinct value v (nulls dropped);
* w(v) = floor(resolution * B(v) / T), computed in exact decimal arithmetic;
* values with w(v) = 0 are ignored, N = sum of w, C(v) = running sum of w;
* the p-th threshold is the smallest v with 100 * (C(v) - 1) >= p * (N - 1).

That equals the element at index ceil(p/100 * (N - 1)) of the sorted list in which
each value is repeated w(v) times, without building the list.  Because every kept
value has w(v) >= 1 and the weights sum to at most ``resolution``, the window that
computes C(v) holds at most ``resolution`` rows per group, whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocklens.catalog import THRESHOLD_PERCENTS

_EXACT = "decimal(38,6)"


def weighted_histogram(long_df: DataFrame, groups: Sequence[str], value: str = "value", weight: str = "bloc") -> DataFrame:
    """Per group and distinct non-null value: the total weight and its share of the
    group's total weight T, T counting rows whose value is null.

    Columns: groups..., measure_value, weight, share.
    """
    groups = list(groups)
    totals = long_df.groupBy(*groups).agg(F.sum(weight).alias("_T"))
    hist = (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).alias("measure_value"))
        .agg(F.sum(weight).alias("weight"))
    )
    return hist.join(totals, groups, "inner").select(
        *groups, "measure_value", "weight", F.try_divide(F.col("weight"), F.col("_T")).alias("share")
    )


def integer_weights(long_df: DataFrame, groups: Sequence[str], value: str = "value", weight: str = "bloc", resolution: int = 10**6) -> DataFrame:
    """Per group and distinct non-null value, the integer weight w(v) > 0.

    Columns: groups..., value, w.  Negative weights are rejected by raising.
    """
    groups = list(groups)
    checked = long_df.withColumn(
        "_wd",
        F.when(F.col(weight) < 0, F.raise_error(F.lit("negative weight in weighted thresholds")))
        .otherwise(F.col(weight))
        .cast(_EXACT),
    )
    totals = checked.groupBy(*groups).agg(F.sum("_wd").alias("_T"))
    hist = checked.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.sum("_wd").alias("_B"))
    w = F.expr(f"(_B * {int(resolution)}) div _T")
    return (
        hist.join(totals, groups, "inner")
        .where(F.col("_T") > 0)
        .select(*groups, value, w.cast("bigint").alias("w"))
        .where(F.col("w") > 0)
    )


def weighted_thresholds(
    long_df: DataFrame,
    groups: Sequence[str],
    skeleton: DataFrame,
    value: str = "value",
    weight: str = "bloc",
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    resolution: int = 10**6,
) -> DataFrame:
    """Size-weighted percentile thresholds, one row per skeleton row and percent.

    ``skeleton`` lists the group keys that must appear (a group with no weight gets a
    null threshold).  Columns: groups..., percent, threshold.
    """
    weights = integer_weights(long_df, groups, value, weight, resolution)
    return thresholds_of_weights(weights, groups, skeleton, value, percents)


def thresholds_of_weights(
    weights: DataFrame,
    groups: Sequence[str],
    skeleton: DataFrame,
    value: str = "value",
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Thresholds from the integer weights (``w``) of each group's distinct values."""
    groups = list(groups)
    part = Window.partitionBy(*groups)
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = weights.select(
        *groups, value, F.sum("w").over(running).alias("C"), F.sum("w").over(part).alias("N")
    )
    picks = [
        F.min(F.when(F.lit(100) * (F.col("C") - 1) >= F.lit(int(p)) * (F.col("N") - 1), F.col(value))).alias(f"t{p}")
        for p in percents
    ]
    wide = cum.groupBy(*groups).agg(*picks)
    full = skeleton.select(*groups).distinct().join(wide, groups, "left")
    entries = F.array(*[F.struct(F.lit(int(p)).alias("percent"), F.col(f"t{p}").cast("double").alias("threshold")) for p in percents])
    return full.select(*groups, F.explode(entries).alias("_e")).select(*groups, "_e.percent", "_e.threshold")


def exact_weighted_quantiles(
    long_df: DataFrame,
    groups: Sequence[str],
    skeleton: DataFrame,
    value: str = "value",
    weight: str = "bloc",
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    chunks: int = 64,
) -> DataFrame:
    """Weighted quantiles on the continuous distribution F(x) = weight at or below x
    over total weight of non-null rows: the smallest value with F(v) >= p/100.

    The running sums are computed as a two-level scan: values are hashed into
    ``chunks`` ordered ranges per group by approximate quantiles of the value, each
    range is summed, the small table of range sums gives every range its offset, and
    the running sum inside a range adds that offset.  No window partition holds more
    than one range, so a group with very many distinct values is split across tasks.
    Columns: groups..., percent, threshold.
    """
    groups = list(groups)
    hist = (
        long_df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
        .groupBy(*groups, value)
        .agg(F.sum(F.col(weight).cast(_EXACT)).alias("_B"))
    )
    fracs = [i / chunks for i in range(1, chunks)]
    edges = hist.groupBy(*groups).agg(F.percentile_approx(value, fracs, 10000).alias("_edges"))
    ranged = hist.join(F.broadcast(edges), groups, "inner").withColumn(
        "_chunk", F.size(F.filter("_edges", lambda e: e < F.col(value)))
    )
    sums = ranged.groupBy(*groups, "_chunk").agg(F.sum("_B").alias("_S"))
    offsets = sums.select(
        *groups,
        "_chunk",
        (F.sum("_S").over(Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_S").over(Window.partitionBy(*groups)).alias("_S_tot"),
    ).fillna(0, subset=["_off"])
    inner = Window.partitionBy(*groups, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ranged.join(offsets, [*groups, "_chunk"], "inner").select(
        *groups, value, (F.col("_off") + F.sum("_B").over(inner)).alias("_C"), "_S_tot"
    )
    picks = [
        F.min(F.when(F.col("_C") * F.lit(100) >= F.col("_S_tot") * F.lit(int(p)), F.col(value))).alias(f"t{p}")
        for p in percents
    ]
    wide = cum.groupBy(*groups).agg(*picks)
    full = skeleton.select(*groups).distinct().join(wide, groups, "left")
    entries = F.array(*[F.struct(F.lit(int(p)).alias("percent"), F.col(f"t{p}").cast("double").alias("threshold")) for p in percents])
    return full.select(*groups, F.explode(entries).alias("_e")).select(*groups, "_e.percent", "_e.threshold")


def thresholds_row(thresholds: DataFrame, smells: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """The thresholds laid out as one row with a column t_<smell>_<p> per threshold."""
    return thresholds.agg(
        *[
            F.max(F.when((F.col("smell") == s) & (F.col("percent") == p), F.col("threshold"))).alias(f"t_{s}_{p}")
            for s in smells
            for p in percents
        ]
    )


def exceedance(
    measures: DataFrame,
    thresholds: DataFrame,
    smells: Sequence[str],
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Share of rows strictly above each threshold, among rows whose measure is known.

    The thresholds (one row per smell and percent) are first laid out as a single
    row and broadcast; a single aggregation over ``measures`` then counts every smell
    and percent at once, optionally per ``by`` segment.  Columns: by..., smell,
    percent, threshold, n_above, n, pct (null when n = 0 or the threshold is null).
    """
    by = list(by)
    trow = thresholds_row(thresholds, smells, percents)
    joined = measures.select(*by, *smells).crossJoin(F.broadcast(trow))
    aggs = []
    for s in smells:
        aggs.append(F.count(s).alias(f"n_{s}"))
        for p in percents:
            aggs.append(F.count_if(F.col(s) > F.col(f"t_{s}_{p}")).alias(f"a_{s}_{p}"))
    # The one-row threshold table is joined again after the aggregation, so that an
    # empty population still reports its thresholds.
    wide = joined.groupBy(*by).agg(*aggs).crossJoin(F.broadcast(trow))
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("smell"),
                F.lit(int(p)).alias("percent"),
                F.col(f"t_{s}_{p}").alias("threshold"),
                F.col(f"a_{s}_{p}").alias("n_above"),
                F.col(f"n_{s}").alias("n"),
            )
            for s in smells
            for p in percents
        ]
    )
    long = wide.select(*by, F.explode(entries).alias("_e")).select(*by, "_e.*")
    n_above = F.when(F.col("threshold").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("n_above"))
    return long.select(
        *by,
        "smell",
        "percent",
        "threshold",
        n_above.alias("n_above"),
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("threshold").isNull(), F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.lit(100.0) * F.col("n_above"), F.col("n").cast("double")))
        .alias("pct"),
    )
