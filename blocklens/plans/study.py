"""The smell study as lazy DataFrame plans over the four collections.

``Study`` assembles the collections once per plan and exposes each population and
result as a property; the module-level functions are the named queries, each
taking a session and the folder that holds the input tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocklens.catalog import CATEGORIES, DENSITY_SMELLS, PURITY_PERCENTS, THRESHOLD_PERCENTS, measure_of, smell_columns
from blocklens.functions.scalars import pct, pct_label
from blocklens.operators import aggregates as agg
from blocklens.operators import assembly as asm
from blocklens.operators.calibration import exceedance, thresholds_row, weighted_histogram, weighted_thresholds
from blocklens.operators.measures import to_long, with_distinct_smells, with_measures
from blocklens.operators.origins import smell_origins as trace_smells
from blocklens.operators.stability import threshold_stability as jackknife
from blocklens.operators.standing import standing
from blocklens.session import table_path, written
from blocklens.sources.collections import StudyInputs, load_inputs, read_table

SEGMENT = ("size_level", "mastery_level")


class Study:
    """Populations and results of the smell study over one set of inputs."""

    def __init__(
        self,
        inputs: StudyInputs,
        smells: tuple[str, ...] | None = None,
        arrays: bool = False,
        created: bool = False,
        materialize: bool = False,
    ):
        """The study covers ``smells``: by default every one that the reports' schema holds.

        ``materialize=True`` writes the assembled projects once as Parquet under the
        checkpoint folder, so that plans with several branches over the population
        read only the columns they need of that, instead of re-reading and
        re-shuffling the raw collections for each branch."""
        self.inputs = inputs
        self.smells = tuple(smells or smell_columns(inputs.reports.schema))
        self.arrays = arrays
        self.created = created
        self.materialize = materialize

    # ---- populations -------------------------------------------------
    @cached_property
    def assembly(self) -> DataFrame:
        return asm.assemble(self.inputs, with_arrays=self.arrays, with_created=self.created)

    @cached_property
    def levels(self) -> DataFrame:
        df = asm.with_levels(self.assembly)
        return written(df, "assembly") if self.materialize else df

    @cached_property
    def analysed(self) -> DataFrame:
        """Analysed projects with their smell measures and distinct-smell count."""
        return with_distinct_smells(with_measures(asm.analysed(self.levels), self.smells), self.smells)

    @cached_property
    def originals(self) -> DataFrame:
        return asm.originals(self.analysed)

    @cached_property
    def proficient(self) -> DataFrame:
        return asm.cohort(self.originals, 3)

    def _skeleton(self, keys: DataFrame | None = None) -> DataFrame:
        """All smells, optionally crossed with the distinct rows of ``keys``."""
        smells = self.originals.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in self.smells])).alias("smell"))
        return smells if keys is None else keys.distinct().crossJoin(smells)

    # ---- calibration -------------------------------------------------
    @cached_property
    def thresholds(self) -> DataFrame:
        """Size-weighted thresholds of the proficient cohort.

        They are computed from the originals with a weight that is the bloc for
        cohort rows and zero otherwise: values held only outside the cohort get no
        integer weight, and the plan shares the originals' subtree (and its
        shuffles) with the risk computation that follows."""
        weighted = self.originals.withColumn("_cohort_bloc", F.when(F.col("mastery_level") == 3, F.col("bloc")).otherwise(F.lit(0.0)))
        long = to_long(weighted, ["_cohort_bloc"], self.smells)
        return weighted_thresholds(long, ["smell"], self._skeleton(), weight="_cohort_bloc").select("smell", "percent", "threshold")

    @cached_property
    def risk(self) -> DataFrame:
        return exceedance(self.originals, self.thresholds, self.smells, THRESHOLD_PERCENTS)

    def t90_row(self) -> DataFrame:
        return thresholds_row(self.thresholds.where(F.col("percent") == 90), self.smells, (90,))

    # ---- named results -----------------------------------------------
    def project_assembly(self) -> DataFrame:
        return self.assembly.select(*asm.ASSEMBLY_COLUMNS)

    def project_levels(self) -> DataFrame:
        return self.levels.select("_id", "total", "bloc", "mastery_level", "size_level")

    def analysed_projects(self) -> DataFrame:
        return self.analysed.select(*asm.ANALYSED_COLUMNS)

    def original_projects(self) -> DataFrame:
        return self.originals.select(*asm.ANALYSED_COLUMNS)

    def remix_projects(self) -> DataFrame:
        return asm.remixes(self.analysed).select(*asm.ANALYSED_COLUMNS)

    def projects_with_variables(self) -> DataFrame:
        return asm.with_variables(self.analysed).select(*asm.ANALYSED_COLUMNS)

    def proficient_weights(self) -> DataFrame:
        return asm.with_weight_share(self.proficient.select("_id", "bloc")).select("_id", "bloc", "total_bloc", "weight_share")

    def smell_measures(self) -> DataFrame:
        return self.analysed.select("_id", *self.smells, "DC_same", "DC_inter")

    def distinct_smell_counts(self) -> DataFrame:
        return self.analysed.select("_id", "n_smells")

    def dataset_summary(self) -> DataFrame:
        return agg.dataset_summary(self.inputs.metadata, self.levels)

    def smell_prevalence(self) -> DataFrame:
        return agg.prevalence(self.originals, self.smells)

    def weighted_histogram(self) -> DataFrame:
        long = to_long(self.proficient, ["bloc"], self.smells)
        return weighted_histogram(long, ["smell"])

    def smell_thresholds(self) -> DataFrame:
        return self.thresholds

    def smell_risk(self) -> DataFrame:
        return self.risk

    def risk_table(self) -> DataFrame:
        r = self.risk
        wide = r.groupBy("smell").agg(
            *[F.max(F.when(F.col("percent") == p, F.col("threshold"))).alias(f"t{p}") for p in THRESHOLD_PERCENTS],
            *[F.max(F.when(F.col("percent") == p, F.col("pct"))).alias(f"pct{p}") for p in THRESHOLD_PERCENTS],
        )
        return wide.select(
            "smell",
            *[f"t{p}" for p in THRESHOLD_PERCENTS],
            *[f"pct{p}" for p in THRESHOLD_PERCENTS],
            *[pct_label(f"pct{p}").alias(f"label{p}") for p in THRESHOLD_PERCENTS],
        )

    def smell_overview(self, catalog: DataFrame) -> DataFrame:
        """Per smell of the reports: how it is measured, its category where the catalog knows
        it, how often originals show it, its thresholds and the share above each."""
        measures = F.create_map(*[F.lit(x) for s in self.smells for x in (s, measure_of(s))])
        found = self.smell_prevalence().select("smell", measures[F.col("smell")].alias("measure"), "n_found", F.col("pct").alias("pct_found"))
        categories = catalog.select(F.col("code").alias("smell"), "category")
        figures = [f"{kind}{p}" for kind in ("t", "pct") for p in THRESHOLD_PERCENTS]
        return found.join(categories, "smell", "left").join(self.risk_table(), "smell", "left").select("smell", "measure", "category", "n_found", "pct_found", *figures)

    def creator_smell_trend(self, least: int = 3) -> DataFrame:
        """Per creator with at least ``least`` dated originals: does smell density fall over time?

        The slope comes from moments that combine before the shuffle, so a creator with a
        tenth of all projects needs no task of its own.
        """
        density = sum((F.col(s) for s in DENSITY_SMELLS), F.lit(0.0))
        years = F.unix_micros("created") / F.lit(365.25 * 86_400_000_000)
        dated = self.originals.where(F.col("created").isNotNull()).select("creator", "created", density.alias("density"), years.alias("years"))
        trend = dated.groupBy("creator").agg(
            F.count("*").alias("n_originals"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
            F.avg("density").alias("mean_density"),
            (F.round(F.regr_slope("density", "years"), 9) + F.lit(0.0)).alias("slope_per_year"),
        )
        several = trend.where((F.col("n_originals") >= least) & (F.col("first_created") < F.col("last_created")))
        return several.withColumn("falling", F.col("slope_per_year") < 0)

    def category_means(self, category: str) -> DataFrame:
        members = CATEGORIES[category]
        return agg.segment_means(self.originals, members).select(*SEGMENT, "n_projects", *members)

    def clone_comparison(self) -> DataFrame:
        cols = ("DC", "DC_same", "DC_inter")
        return agg.segment_means(self.originals, cols).select(*SEGMENT, "n_projects", *cols)

    def purity_means(self) -> DataFrame:
        return agg.segment_means(self.originals, ["so_avg"], names=["purity"]).select(*SEGMENT, "n_projects", "purity")

    def low_purity_share(self, cutoff: float = 0.5) -> DataFrame:
        return agg.share_below(self.originals, "so_avg", cutoff)

    def pooled(self, population: DataFrame, array_col: str, percents, by=(), skeleton=None) -> DataFrame:
        values = agg.elements(population, array_col, keep=list(by))
        return agg.pooled_percentiles(values, percents, by=by, skeleton=skeleton)

    def script_length_percentiles(self) -> DataFrame:
        return self.pooled(self.proficient, "bloc_per_script", THRESHOLD_PERCENTS)

    def purity_percentiles(self) -> DataFrame:
        return self.pooled(self.proficient, "purity_vals", PURITY_PERCENTS)

    def script_length_by_level(self) -> DataFrame:
        levels = self.originals.select("mastery_level")
        return self.pooled(self.originals, "bloc_per_script", THRESHOLD_PERCENTS, by=["mastery_level"], skeleton=levels).select(
            "mastery_level", "percent", "value", "n"
        )

    def thresholds_by_mastery_level(self) -> DataFrame:
        long = to_long(self.originals, ["mastery_level", "bloc"], self.smells)
        skeleton = self._skeleton(self.originals.select("mastery_level"))
        return weighted_thresholds(long, ["mastery_level", "smell"], skeleton).select(
            "mastery_level", "smell", "percent", "threshold"
        )

    def prevalence_by_year(self) -> DataFrame:
        # Calendar year in UTC, whatever the session's time zone.
        zone = self.originals.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
        dated = self.originals.where(F.col("created").isNotNull()).withColumn(
            "created_year", F.year(F.to_utc_timestamp("created", zone)).cast("int")
        )
        return agg.prevalence(dated, self.smells, by=["created_year"]).select("created_year", "smell", "n_found", "n", "pct")

    def smell_profile_by_creator(self) -> DataFrame:
        t = self.t90_row()
        flag = F.lit(False)
        for s in self.smells:
            flag = flag | F.coalesce(F.col(s) > F.col(f"t_{s}_90"), F.lit(False))
        flagged = self.originals.select("creator", "bloc", "n_smells", *self.smells).crossJoin(F.broadcast(t)).withColumn("_above", flag)
        out = flagged.groupBy("creator").agg(
            F.count(F.lit(1)).alias("n_originals"),
            F.sum("bloc").alias("total_bloc"),
            F.avg("n_smells").alias("mean_smells"),
            F.count_if("_above").alias("n_above_90"),
        )
        return out.select(
            "creator",
            F.col("n_originals").cast("bigint"),
            "total_bloc",
            "mean_smells",
            F.col("n_above_90").cast("bigint"),
            (F.col("n_above_90") / F.col("n_originals")).alias("share_above_90"),
        )

    def remix_vs_original_smells(self) -> DataFrame:
        child = asm.remixes(self.analysed).select(F.col("original").alias("_parent"), *[F.col(s).alias(f"c_{s}") for s in self.smells])
        parent = self.analysed.select(F.col("_id").alias("_parent"), *[F.col(s).alias(f"p_{s}") for s in self.smells])
        pairs = child.join(parent, "_parent", "inner")
        aggs = []
        for s in self.smells:
            c, p = F.col(f"c_{s}").cast("double"), F.col(f"p_{s}").cast("double")
            both = c.isNotNull() & p.isNotNull()
            aggs += [
                F.count_if(both).alias(f"_n_{s}"),
                F.avg(F.when(both, c - p)).alias(f"_d_{s}"),
                F.count_if(c > p).alias(f"_h_{s}"),
                F.count_if(c < p).alias(f"_l_{s}"),
            ]
        wide = pairs.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(s).alias("smell"),
                    F.col(f"_n_{s}").cast("bigint").alias("n_pairs"),
                    F.col(f"_d_{s}").alias("mean_delta"),
                    F.col(f"_h_{s}").cast("bigint").alias("n_higher"),
                    F.col(f"_l_{s}").cast("bigint").alias("n_lower"),
                )
                for s in self.smells
            ]
        )
        return wide.select(F.explode(entries).alias("_e")).select("_e.*")

    def remix_smell_inheritance(self) -> DataFrame:
        """Per smell, over analysed remixes whose parent is analysed: how many parents
        have the smell (measure above zero), how many of their remixes keep it, and
        how often remixes of parents without it show it anyway.  A null measure is
        absent, as in prevalence."""
        child = asm.remixes(self.analysed).select(F.col("original").alias("_parent"), *[F.col(s).alias(f"c_{s}") for s in self.smells])
        parent = self.analysed.select(F.col("_id").alias("_parent"), *[F.col(s).alias(f"p_{s}") for s in self.smells])
        pairs = child.join(parent, "_parent", "inner")
        aggs = [F.count(F.lit(1)).alias("_pairs")]
        for s in self.smells:
            has_p, has_c = F.coalesce(F.col(f"p_{s}") > 0, F.lit(False)), F.coalesce(F.col(f"c_{s}") > 0, F.lit(False))
            aggs += [
                F.count_if(has_p).alias(f"_p_{s}"),
                F.count_if(has_p & has_c).alias(f"_k_{s}"),
                F.count_if(~has_p & has_c).alias(f"_g_{s}"),
            ]
        wide = pairs.agg(*aggs)
        entries = F.array(
            *[
                F.struct(F.lit(s).alias("smell"), F.col(f"_p_{s}").alias("p"), F.col(f"_k_{s}").alias("k"), F.col(f"_g_{s}").alias("g"))
                for s in self.smells
            ]
        )
        long = wide.select("_pairs", F.explode(entries).alias("_e"))
        return long.select(
            F.col("_e.smell").alias("smell"),
            F.col("_pairs").cast("bigint").alias("n_pairs"),
            F.col("_e.p").cast("bigint").alias("n_parent_has"),
            F.col("_e.k").cast("bigint").alias("n_kept"),
            F.try_divide(F.col("_e.k").cast("double"), F.col("_e.p").cast("double")).alias("kept_share"),
            F.try_divide(F.col("_e.g").cast("double"), (F.col("_pairs") - F.col("_e.p")).cast("double")).alias("gained_share"),
        )

    def size_mastery_cube(self) -> DataFrame:
        return (
            self.originals.cube(*SEGMENT)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_projects"), F.avg("n_smells").alias("mean_smells"), F.avg("bloc").alias("mean_bloc"))
            .select(*SEGMENT, "n_projects", "mean_smells", "mean_bloc")
        )

    def top_smelly_originals(self, k: int = 10, salt_buckets: int = 64) -> DataFrame:
        """Top k per size level by (n_smells desc, bloc desc, _id asc).

        A size level holds about a third of all originals, so the ranking runs in two
        steps: a top k within each (level, hash bucket of _id), then a top k over the
        at most ``k * salt_buckets`` survivors of each level.
        """
        order = [F.col("n_smells").desc(), F.col("bloc").desc(), F.col("_id").asc()]
        base = self.originals.select("size_level", "_id", "creator", "n_smells", "bloc").withColumn(
            "_bucket", F.pmod(F.xxhash64("_id"), F.lit(salt_buckets))
        )
        first = base.withColumn("_r", F.row_number().over(Window.partitionBy("size_level", "_bucket").orderBy(*order))).where(F.col("_r") <= k)
        final = first.withColumn("place", F.row_number().over(Window.partitionBy("size_level").orderBy(*order))).where(F.col("place") <= k)
        return final.select("size_level", F.col("place").cast("int"), "_id", "creator", "n_smells", "bloc")

    def smell_cooccurrence(self) -> DataFrame:
        return agg.cooccurrence(self.originals, self.smells)

    def mastery_smell_correlation(self) -> DataFrame:
        return agg.correlation(self.originals, "total", self.smells)

    def segment_risk(self) -> DataFrame:
        r = exceedance(self.originals, self.thresholds.where(F.col("percent") == 90), self.smells, (90,), by=SEGMENT)
        return r.select(*SEGMENT, "smell", "n", "n_above", "pct")

    def smell_density_regression(self) -> DataFrame:
        feats = self.originals.withColumn("_log_bloc", F.log("bloc"))
        fit = agg.least_squares_two(feats, DENSITY_SMELLS, "_log_bloc", "mastery_level")
        return fit.select(
            "smell", "n_rows", "intercept",
            F.col("coef_a").alias("coef_log_bloc"), F.col("coef_b").alias("coef_mastery"), "r_squared",
        )

    def risk_alerts(self) -> DataFrame:
        """Originals whose measure is strictly above its smell's 90th-percentile threshold."""
        t = self.t90_row()
        entries = F.array(
            *[
                F.struct(F.lit(s).alias("smell"), F.col(s).cast("double").alias("measure"), F.col(f"t_{s}_90").alias("threshold"))
                for s in self.smells
            ]
        )
        long = self.originals.select("_id", *self.smells).crossJoin(F.broadcast(t)).select("_id", F.explode(entries).alias("_e"))
        return long.select("_id", "_e.*").where(F.col("measure") > F.col("threshold"))


def smell_measure_catalog(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """The smells found in a reports schema, in code order, with measure, category and name."""
    spark = reports.sparkSession
    codes = smell_columns(reports.schema)
    listing = spark.createDataFrame([(i + 1, c, measure_of(c)) for i, c in enumerate(codes)], "ordinal int, smell string, measure string")
    names = catalog.select(F.col("code").alias("smell"), "category", "name")
    return listing.join(names, "smell", "left").select("ordinal", "smell", "measure", "category", "name")


# ---- named queries over a folder of input tables -------------------------

def _study(spark: SparkSession, location: str, **kw) -> Study:
    return Study(load_inputs(spark, location), **kw)


def project_assembly(spark, location):
    return _study(spark, location).project_assembly()


def creator_scores(spark, location):
    return asm.creator_scores(read_table(spark, location, "creators"))


def project_levels(spark, location):
    return _study(spark, location).project_levels()


def analysed_projects(spark, location):
    return _study(spark, location).analysed_projects()


def original_projects(spark, location):
    return _study(spark, location).original_projects()


def remix_projects(spark, location):
    return _study(spark, location).remix_projects()


def projects_with_variables(spark, location):
    return _study(spark, location).projects_with_variables()


def proficient_weights(spark, location):
    return _study(spark, location).proficient_weights()


def smell_measures(spark, location):
    return _study(spark, location).smell_measures()


def distinct_smell_counts(spark, location):
    return _study(spark, location).distinct_smell_counts()


def dataset_summary(spark, location):
    return _study(spark, location).dataset_summary()


def smell_prevalence(spark, location):
    return _study(spark, location).smell_prevalence()


def weighted_histogram_query(spark, location):
    return _study(spark, location, materialize=True).weighted_histogram()


def smell_thresholds(spark, location):
    return _study(spark, location, materialize=True).smell_thresholds()


def smell_risk(spark, location):
    return _study(spark, location, materialize=True).smell_risk()


def risk_table(spark, location):
    return _study(spark, location, materialize=True).risk_table()


def smell_measure_catalog_query(spark, location):
    # The file's own schema tells which smells the detector reports.
    return smell_measure_catalog(spark.read.parquet(table_path(location, "reports")), read_table(spark, location, "smell_catalog"))


def dead_code_means(spark, location):
    return _study(spark, location).category_means("dead code")


def duplication_means(spark, location):
    return _study(spark, location).category_means("duplication")


def readability_means(spark, location):
    return _study(spark, location).category_means("readability")


def complexity_means(spark, location):
    return _study(spark, location).category_means("complexity")


def clone_comparison(spark, location):
    return _study(spark, location).clone_comparison()


def purity_means(spark, location):
    return _study(spark, location).purity_means()


def low_purity_share(spark, location):
    return _study(spark, location).low_purity_share()


def script_length_percentiles(spark, location):
    return _study(spark, location, arrays=True).script_length_percentiles()


def purity_percentiles(spark, location):
    return _study(spark, location, arrays=True).purity_percentiles()


def script_length_by_level(spark, location):
    return _study(spark, location, arrays=True, materialize=True).script_length_by_level()


def thresholds_by_mastery_level(spark, location):
    return _study(spark, location, materialize=True).thresholds_by_mastery_level()


def prevalence_by_year(spark, location):
    return _study(spark, location, created=True).prevalence_by_year()


def smell_profile_by_creator(spark, location):
    return _study(spark, location, materialize=True).smell_profile_by_creator()


def remix_vs_original_smells(spark, location):
    return _study(spark, location, materialize=True).remix_vs_original_smells()


def remix_smell_inheritance(spark, location):
    return _study(spark, location, materialize=True).remix_smell_inheritance()


def creator_smell_trend(spark, location):
    return _study(spark, location, created=True).creator_smell_trend()


def project_standing(spark, location):
    """Where each original stands on every smell among projects of its size and author mastery."""
    study = _study(spark, location, materialize=True)
    return standing(study.originals, study.smells, SEGMENT)


def smell_origins(spark, location):
    """The ancestor that introduced each smell of a remix."""
    study = _study(spark, location, materialize=True)
    return trace_smells(study.analysed, study.smells)


def threshold_stability(spark, location):
    """How far each threshold depends on which authors are in the proficient cohort."""
    study = _study(spark, location, materialize=True)
    return jackknife(study.proficient, study.smells)


def size_mastery_cube(spark, location):
    return _study(spark, location).size_mastery_cube()


def top_smelly_originals(spark, location):
    return _study(spark, location).top_smelly_originals()


def smell_cooccurrence(spark, location):
    return _study(spark, location).smell_cooccurrence()


def mastery_smell_correlation(spark, location):
    return _study(spark, location).mastery_smell_correlation()


def segment_risk(spark, location):
    return _study(spark, location, materialize=True).segment_risk()


def smell_density_regression(spark, location):
    return _study(spark, location).smell_density_regression()
