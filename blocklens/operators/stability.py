"""How far thresholds depend on which authors are in the cohort (a delete-a-group jackknife)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocklens.operators.calibration import thresholds_of_weights
from blocklens.operators.measures import to_long

_WHOLE = -1  # stands for the cohort from which no group is left out


def threshold_stability(cohort: DataFrame, smells: Sequence[str], groups: int = 100, resolution: int = 10**6) -> DataFrame:
    """Thresholds of the cohort, and how they vary when one group of authors is left out.

    An author's group is the CRC-32 of the name modulo ``groups``.  The cohort is summed
    once per smell, distinct measure and group.  The histogram without a group is then the
    whole one less that group's part, so no project is read again for any of them.

    Columns: smell, percent, threshold, n_groups, n_changed, t_min, t_max, std_error (null
    with fewer than two known thresholds).
    """
    group = F.pmod(F.crc32(F.col("creator").cast("binary")), F.lit(groups)).cast("int")
    rows = cohort.select(group.alias("g"), F.col("bloc").cast("decimal(38,6)").alias("bloc"), *smells)
    by_group = to_long(rows, ["g", "bloc"], smells).where(F.col("value").isNotNull()).groupBy("smell", "value", "g").agg(F.sum("bloc").alias("b"))
    # At most one entry per group stands in a row of either table; ``totals`` is one row.
    values = by_group.groupBy("smell", "value").agg(F.sum("b").alias("held"), F.map_from_entries(F.collect_list(F.struct("g", "b"))).alias("parts"))
    totals = rows.groupBy("g").agg(F.sum("bloc").alias("t")).agg(F.sum("t").alias("total"), F.collect_list(F.struct("g", "t")).alias("listed"))
    left_out = totals.select("total", F.concat(F.array(F.struct(F.lit(_WHOLE).alias("g"), F.lit(0).cast("decimal(38,6)").alias("t"))), "listed").alias("left_out"))

    weight = f"CASE WHEN total > o.t THEN CAST(((held - coalesce(try_element_at(parts, o.g), 0)) * {int(resolution)}) div (total - o.t) AS bigint) ELSE 0 END"
    weighed = F.expr(f"filter(transform(left_out, o -> named_struct('g', o.g, 'w', {weight})), x -> x.w > 0)")
    weights = values.crossJoin(F.broadcast(left_out)).select("smell", "value", F.inline(weighed))
    keys = left_out.select(F.explode("left_out.g").alias("g")).select("g", F.explode(F.array(*map(F.lit, smells))).alias("smell"))

    found = thresholds_of_weights(weights, ["smell", "g"], keys)
    whole = F.max(F.when(F.col("g") == _WHOLE, F.col("threshold"))).over(Window.partitionBy("smell", "percent"))
    part = F.col("g") != _WHOLE
    t = F.when(part, F.col("threshold"))
    figures = found.withColumn("whole", whole).groupBy("smell", "percent").agg(
        F.max("whole").alias("threshold"),
        F.count_if(part).alias("n_groups"),
        F.count_if(part & ~F.col("threshold").eqNullSafe(F.col("whole"))).alias("n_changed"),
        F.min(t).alias("t_min"),
        F.max(t).alias("t_max"),
        F.count(t).alias("known"),
        F.var_pop(t).alias("variance"),
    )
    # (g - 1) / g times the sum of squared deviations is g - 1 times their mean.
    error = F.when(F.col("known") < 2, F.lit(None)).when(F.col("t_min") == F.col("t_max"), F.lit(0.0)).otherwise(F.sqrt((F.col("known") - 1) * F.col("variance")))
    return figures.select("smell", "percent", "threshold", "n_groups", "n_changed", "t_min", "t_max", error.alias("std_error"))
