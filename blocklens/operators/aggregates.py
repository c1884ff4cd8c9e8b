"""Aggregations of the study: prevalence, segment means, pooled percentiles, census,
co-occurrence, correlation and least-squares fits.

Per-smell results are computed as one wide aggregation over the population (a
single pass with map-side partial aggregation) and only the small result is laid
out as one row per smell, so the work does not grow with the number of smells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocklens.catalog import SMELLS
from blocklens.functions.scalars import pct


def prevalence(df: DataFrame, smells: Sequence[str] = SMELLS, by: Sequence[str] = ()) -> DataFrame:
    """Per smell (and ``by`` segment): n_found = rows whose measure is above zero
    (null is not found), n = rows, pct = 100 * n_found / n.  Every smell gets a row."""
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(s) > 0).alias(f"_f_{s}") for s in smells]
    wide = df.groupBy(*by).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(s).alias("smell"), F.col(f"_f_{s}").alias("n_found")) for s in smells])
    return wide.select(*by, "_n", F.explode(entries).alias("_e")).select(
        *by,
        F.col("_e.smell").alias("smell"),
        F.col("_e.n_found").cast("bigint").alias("n_found"),
        F.col("_n").cast("bigint").alias("n"),
        pct(F.col("_e.n_found"), F.col("_n")).alias("pct"),
    )


def segment_means(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = ("size_level", "mastery_level"),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Unweighted mean of each column per segment, nulls skipped; n_projects = rows.
    Empty segments get no row."""
    names = list(names) if names is not None else list(columns)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_projects"),
        *[F.avg(c).alias(n) for c, n in zip(columns, names)],
    )


def elements(df: DataFrame, array_col: str, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """One row per array element; null and empty arrays give none, null elements are dropped."""
    return df.select(*keep, F.explode(array_col).alias(value)).where(F.col(value).isNotNull())


def running_counts(freq: DataFrame, by: Sequence[str], value: str = "value", chunks: int = 64) -> DataFrame:
    """Add to each distinct ``value`` of a group how many rows hold it or a lower one.

    ``freq`` has one row per group and distinct value with its number of rows, ``_cnt``.
    The distinct values of a group are cut into ``chunks`` ranges, and ranks are running
    counts within a range on top of the small table of range totals, so no task holds all
    values of a group.  Adds ``_upto`` and ``_n``, the number of rows of the group.
    """
    by = list(by)
    edges = freq.groupBy(*by).agg(F.percentile_approx(value, [i / chunks for i in range(1, chunks)], 10000).alias("_edges"))
    ranged = (freq.join(edges, by) if by else freq.crossJoin(edges)).withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col(value))))
    group = Window.partitionBy(*by)
    totals = ranged.groupBy(*by, "_range").agg(F.sum("_cnt").alias("_t"))
    before = F.sum("_t").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_t")
    totals = totals.select(*by, "_range", before.alias("_before"), F.sum("_t").over(group).alias("_n"))
    inside = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(totals, [*by, "_range"]).withColumn("_upto", F.col("_before") + F.sum("_cnt").over(inside))


def pooled_percentiles(
    values: DataFrame,
    percents: Sequence[int],
    value: str = "value",
    by: Sequence[str] = (),
    skeleton: DataFrame | None = None,
    chunks: int = 64,
) -> DataFrame:
    """Exact percentiles with linear interpolation at position p/100 * (n - 1).

    Values are first counted per distinct value and ranked by ``running_counts``.
    Columns: by..., percent, value, n.  ``skeleton`` lists ``by`` keys that must appear
    even with no values.
    """
    by = list(by)
    ranked = running_counts(values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt")), by, value, chunks)

    def at(p: int, rounded) -> Column:
        return F.min(F.when(F.col("_upto") > rounded((F.col("_n") - 1) * F.lit(p / 100.0)), F.col(value).cast("double")))

    picks = [F.struct(F.lit(int(p)).alias("percent"), at(p, F.floor).alias("low"), at(p, F.ceil).alias("high")) for p in percents]
    res = ranked.groupBy(*by).agg(F.max("_n").alias("_n"), F.array(*picks).alias("_picks"))
    listed = F.array(*[F.lit(int(p)) for p in percents])
    keys = skeleton.select(*by).distinct() if skeleton is not None else None
    # Without groups there is one row even for an empty pool.
    res = keys.join(res, by, "left") if keys is not None else res
    out = res.select(*by, F.coalesce("_n", F.lit(0)).alias("_n"), "_picks", F.posexplode(listed).alias("_i", "percent")).withColumn("_pick", F.get("_picks", F.col("_i")))
    place = (F.col("_n") - 1) * (F.col("percent") / 100.0)
    low, high = F.col("_pick.low"), F.col("_pick.high")
    mixed = F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)
    return out.select(*by, F.col("percent").cast("int").alias("percent"), mixed.alias("value"), F.col("_n").cast("bigint").alias("n"))


def approx_percentiles(
    values: DataFrame,
    percents: Sequence[int],
    value: str = "value",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles from mergeable quantile sketches (``percentile_approx``).

    The returned values are elements of the pool, with a rank error of at most
    n / accuracy.  n is exact.  Columns: percent, value, n.
    """
    fracs = [p / 100.0 for p in percents]
    res = values.agg(
        F.percentile_approx(F.col(value).cast("double"), fracs, accuracy).alias("_vals"),
        F.count(F.col(value)).alias("_n"),
    )
    out = res.select("_n", "_vals", F.posexplode(F.array(*[F.lit(int(p)) for p in percents])).alias("_i", "percent"))
    return out.select(
        F.col("percent").cast("int").alias("percent"),
        F.when(F.col("_n") > 0, F.element_at("_vals", F.col("_i") + 1)).cast("double").alias("value"),
        F.col("_n").cast("bigint").alias("n"),
    )


def share_below(df: DataFrame, column: str, cutoff: float = 0.5) -> DataFrame:
    """One row: n_low = rows with column < cutoff (null is not low), n = rows, pct."""
    res = df.agg(F.count_if(F.col(column) < F.lit(float(cutoff))).alias("n_low"), F.count(F.lit(1)).alias("n"))
    return res.select(
        F.col("n_low").cast("bigint"), F.col("n").cast("bigint"), pct("n_low", "n").alias("pct")
    )


def dataset_summary(metadata: DataFrame, joined: DataFrame) -> DataFrame:
    """One-row census over the raw metadata and the assembled projects.

    ``joined`` must carry script, bloc, total (or mastery_level), original, creator,
    var_count and custom_block_count.  The zero-script count is taken before the
    trivial-project filter and divided by the analysed count.
    """
    collected = metadata.agg(F.count_distinct("_id").alias("collected"))
    is_analysed = (
        (F.col("script") > 0) & (F.col("bloc") > 0) & ~F.isnan("bloc") & (F.col("mastery_level") > 0)
    )
    flagged = joined.withColumn("_a", F.coalesce(is_analysed, F.lit(False)))
    a = F.col("_a")
    is_original = a & F.coalesce(F.col("_id") == F.col("original"), F.lit(False))
    is_remix = a & F.col("original").isNotNull() & F.coalesce(F.col("_id") != F.col("original"), F.lit(False))
    stats = flagged.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(F.col("script") == 0).alias("zero_script"),
        F.count_if(a).alias("analysed"),
        F.count_distinct(F.when(a, F.col("creator"))).alias("n_creators"),
        F.count_if(is_original).alias("originals"),
        F.count_if(is_remix).alias("remixes"),
        F.count_if(a & F.coalesce(F.col("var_count") == 0, F.lit(False))).alias("_no_vars"),
        F.count_if(a & F.coalesce(F.col("custom_block_count") == 0, F.lit(False))).alias("_no_custom"),
        F.count_if(is_original & (F.col("mastery_level") == 3)).alias("proficient"),
    )
    both = collected.crossJoin(stats)
    counts = {
        "collected": F.col("collected"),
        "joined": F.col("joined"),
        "zero_script": F.col("zero_script"),
        "analysed": F.col("analysed"),
        "n_creators": F.col("n_creators"),
        "originals": F.col("originals"),
        "remixes": F.col("remixes"),
        "with_variables": F.col("analysed") - F.col("_no_vars"),
        "with_custom_blocks": F.col("analysed") - F.col("_no_custom"),
        "proficient": F.col("proficient"),
    }
    out = both.select(*[e.cast("bigint").alias(k) for k, e in counts.items()])
    return out.select(
        "*",
        *[
            pct(k, "analysed").alias(f"{k}_pct")
            for k in ("zero_script", "originals", "remixes", "with_variables", "with_custom_blocks")
        ],
    )


def cooccurrence(df: DataFrame, smells: Sequence[str] = SMELLS) -> DataFrame:
    """For every unordered pair of smells (a < b by code): n_a, n_b, n_both and the
    Jaccard index n_both / (n_a + n_b - n_both).  One pass computes all pair counts."""
    smells = sorted(smells)
    pairs = [(a, b) for i, a in enumerate(smells) for b in smells[i + 1:]]
    aggs = [F.count_if(F.col(s) > 0).alias(f"_n_{s}") for s in smells]
    aggs += [F.count_if((F.col(a) > 0) & (F.col(b) > 0)).alias(f"_b_{a}_{b}") for a, b in pairs]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("smell_a"),
                F.lit(b).alias("smell_b"),
                F.col(f"_n_{a}").alias("n_a"),
                F.col(f"_n_{b}").alias("n_b"),
                F.col(f"_b_{a}_{b}").alias("n_both"),
            )
            for a, b in pairs
        ]
    )
    long = wide.select(F.explode(entries).alias("_e")).select("_e.*")
    return long.select(
        "smell_a",
        "smell_b",
        F.col("n_a").cast("bigint"),
        F.col("n_b").cast("bigint"),
        F.col("n_both").cast("bigint"),
        F.try_divide(F.col("n_both").cast("double"), (F.col("n_a") + F.col("n_b") - F.col("n_both")).cast("double")).alias("jaccard"),
    )


def correlation(df: DataFrame, x: str, smells: Sequence[str] = SMELLS) -> DataFrame:
    """Population Pearson correlation between ``x`` and each smell measure over rows
    where the measure is known (and x too).  Null when n < 2 or a variance is zero."""
    aggs = []
    for s in smells:
        xs = F.when(F.col(s).isNotNull(), F.col(x).cast("double"))
        ys = F.when(F.col(x).isNotNull(), F.col(s).cast("double"))
        aggs += [
            F.count(F.when(F.col(x).isNotNull(), F.col(s))).alias(f"_n_{s}"),
            F.covar_pop(xs, ys).alias(f"_c_{s}"),
            F.var_pop(xs).alias(f"_vx_{s}"),
            F.var_pop(ys).alias(f"_vy_{s}"),
        ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("smell"),
                F.col(f"_n_{s}").alias("n"),
                F.col(f"_c_{s}").alias("c"),
                F.col(f"_vx_{s}").alias("vx"),
                F.col(f"_vy_{s}").alias("vy"),
            )
            for s in smells
        ]
    )
    long = wide.select(F.explode(entries).alias("_e")).select("_e.*")
    r = F.col("c") / F.sqrt(F.col("vx") * F.col("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return long.select("smell", F.col("n").cast("bigint"), F.when(ok, bounded).alias("pearson"))


def least_squares_two(df: DataFrame, y_cols: Sequence[str], a: str, b: str, names: Sequence[str] | None = None) -> DataFrame:
    """Ordinary least squares y = intercept + coef_a * a + coef_b * b, one fit per y column.

    The fit uses centred second moments (``var_pop``/``covar_pop``, numerically stable
    one-pass aggregates) and solves the 2x2 normal equations in closed form; no data
    leaves the executors except one row of moments per fit.  Coefficients are null
    when the solution is not unique (a singular moment matrix); r_squared is null only
    when y does not vary.
    Columns: smell, n_rows, intercept, coef_a, coef_b, r_squared.
    """
    names = list(names) if names is not None else list(y_cols)
    aggs = []
    for y in y_cols:
        ok = F.col(y).isNotNull() & F.col(a).isNotNull() & F.col(b).isNotNull()
        ya, aa, ba = (F.when(ok, F.col(c).cast("double")) for c in (y, a, b))
        aggs += [
            F.count_if(ok).alias(f"{y}__n"),
            F.avg(ya).alias(f"{y}__my"),
            F.avg(aa).alias(f"{y}__ma"),
            F.avg(ba).alias(f"{y}__mb"),
            F.var_pop(aa).alias(f"{y}__saa"),
            F.var_pop(ba).alias(f"{y}__sbb"),
            F.covar_pop(aa, ba).alias(f"{y}__sab"),
            F.covar_pop(aa, ya).alias(f"{y}__say"),
            F.covar_pop(ba, ya).alias(f"{y}__sby"),
            F.var_pop(ya).alias(f"{y}__syy"),
        ]
    wide = df.agg(*aggs)
    fields = ("n", "my", "ma", "mb", "saa", "sbb", "sab", "say", "sby", "syy")
    entries = F.array(
        *[
            F.struct(F.lit(nm).alias("smell"), *[F.col(f"{y}__{f}").alias(f) for f in fields])
            for y, nm in zip(y_cols, names)
        ]
    )
    m = wide.select(F.explode(entries).alias("_e")).select("_e.*")
    det = F.col("saa") * F.col("sbb") - F.col("sab") * F.col("sab")
    scale = F.col("saa") * F.col("sbb")
    unique = (F.col("n") >= 3) & (scale > 0) & (det > F.lit(1e-12) * scale)
    coef_a = (F.col("sbb") * F.col("say") - F.col("sab") * F.col("sby")) / det
    coef_b = (F.col("saa") * F.col("sby") - F.col("sab") * F.col("say")) / det
    m = m.select(
        "*",
        F.when(unique, coef_a).alias("coef_a"),
        F.when(unique, coef_b).alias("coef_b"),
    )
    intercept = F.col("my") - F.col("coef_a") * F.col("ma") - F.col("coef_b") * F.col("mb")
    # Without a unique solution the fitted values are still defined, by one variable alone.
    explained = (
        F.when(unique, F.col("coef_a") * F.col("say") + F.col("coef_b") * F.col("sby"))
        .when(F.col("saa") > 0, F.col("say") * F.col("say") / F.col("saa"))
        .when(F.col("sbb") > 0, F.col("sby") * F.col("sby") / F.col("sbb"))
        .otherwise(0.0)
    )
    r2 = F.when(F.col("syy") > 0, F.lit(1.0) - (F.col("syy") - explained) / F.col("syy"))
    return m.select(
        "smell",
        F.col("n").cast("bigint").alias("n_rows"),
        intercept.alias("intercept"),
        "coef_a",
        "coef_b",
        r2.alias("r_squared"),
    )
