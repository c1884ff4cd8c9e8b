"""The calibrated study as of every delivery batch, in one plan.

Each delivered row is current for a range of batches.  A project's figures so change only
at a few batches; their changes are summed per measure value, and running sums give the
histogram of every batch.  The number of jobs doesn't depend on the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocklens.catalog import THRESHOLD_PERCENTS, smell_columns
from blocklens.functions.scalars import pct
from blocklens.operators import assembly as asm
from blocklens.operators.calibration import weighted_thresholds
from blocklens.operators.measures import to_long, with_measures
from blocklens.session import written
from blocklens.sources.collections import StudyInputs


def current_ranges(rows: DataFrame, deliveries: DataFrame, name: str) -> DataFrame:
    """The delivered rows of a collection with the batches in which each is its project's current one.

    A row counts from the first batch that brought it (``<name>_since``) until a batch
    brings a newer one (``<name>_until``, null if none does).  Rows that were never
    delivered, or never current, go.
    """
    brought = deliveries.where(F.col("collection") == name).groupBy("_id", "analyzed_at").agg(F.min("batch_no").alias("since"))
    newer = Window.partitionBy("_id").orderBy(F.desc("analyzed_at")).rowsBetween(Window.unboundedPreceding, -1)
    ranged = rows.dropDuplicates(["_id", "analyzed_at"]).join(brought, ["_id", "analyzed_at"]).withColumn("until", F.min("since").over(newer))
    current = ranged.where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    return current.withColumnsRenamed({"since": f"{name}_since", "until": f"{name}_until"}).drop("analyzed_at")


def histograms(inputs: StudyInputs, deliveries: DataFrame) -> DataFrame:
    """Per batch, smell and measure value of originals: how many there are, and the blocks of the proficient ones.

    Columns: batch_no, smell, value, n, bloc.  Rows grow with the distinct values, not
    with the projects.
    """
    smells = smell_columns(inputs.reports.schema)
    reports = current_ranges(asm.smell_counts(inputs.reports), deliveries, "reports")
    metrics = current_ranges(asm.metric_values(inputs.metrics), deliveries, "metrics")
    joined = asm.joined_by_project(asm.current_metadata(inputs.metadata), reports, metrics, inputs.creators)
    since, until = F.greatest("reports_since", "metrics_since"), F.least("reports_until", "metrics_until")
    states = with_measures(asm.originals(asm.analysed(joined)), smells).where(until.isNull() | (since < until))
    bloc = F.when(F.col("mastery_level") == 3, F.col("bloc")).otherwise(0.0).cast("decimal(38,6)")
    steps = F.explode(F.array(F.struct(since.alias("batch_no"), F.lit(1).alias("sign")), F.struct(until.alias("batch_no"), F.lit(-1).alias("sign"))))
    changes = to_long(states.select(steps.alias("step"), bloc.alias("bloc"), *smells).where("step.batch_no is not null"), ["step", "bloc"], smells)
    summed = changes.groupBy("smell", "value", F.col("step.batch_no").alias("from")).agg(F.sum("step.sign").alias("n"), F.sum(F.col("bloc") * F.col("step.sign")).alias("bloc"))

    by_value = Window.partitionBy("smell", "value").orderBy("from")
    running = summed.select("smell", "value", "from", F.lead("from").over(by_value).alias("to"), F.sum("n").over(by_value).alias("n"), F.sum("bloc").over(by_value).alias("bloc"))
    # One row with the numbers of all batches.
    batches = deliveries.agg(F.array_sort(F.collect_set("batch_no")).alias("batches"))
    held = F.filter("batches", lambda b: (b >= F.col("from")) & (F.col("to").isNull() | (b < F.col("to"))))
    return running.where("n > 0").crossJoin(F.broadcast(batches)).select(F.explode(held).alias("batch_no"), "smell", "value", "n", "bloc")


def study_history(inputs: StudyInputs, deliveries: DataFrame) -> DataFrame:
    """Thresholds and risks on the data that had been delivered by each batch.

    Columns: batch_no, smell, percent, threshold, n_above, n, pct; the last three as in the
    risk table of the study.  Every batch has a row per smell and percent.
    """
    smells = smell_columns(inputs.reports.schema)
    found = written(histograms(inputs, deliveries), "histograms")
    every = deliveries.select("batch_no").distinct().select("batch_no", F.explode(F.array(*map(F.lit, smells))).alias("smell"))
    limits = weighted_thresholds(found, ["batch_no", "smell"], every)
    wide = limits.groupBy("batch_no", "smell").agg(F.map_from_entries(F.collect_list(F.struct("percent", "threshold"))).alias("t"))
    above = [F.coalesce(F.sum(F.when(F.col("value") > F.col("t")[p], F.col("n"))), F.lit(0)).alias(f"above{p}") for p in THRESHOLD_PERCENTS]
    counted = found.where("value is not null").join(wide, ["batch_no", "smell"]).groupBy("batch_no", "smell").agg(F.sum("n").alias("n"), *above)
    n_above = F.coalesce(*[F.when(F.col("percent") == p, F.col(f"above{p}")) for p in THRESHOLD_PERCENTS], F.lit(0))
    rows = limits.join(counted, ["batch_no", "smell"], "left").withColumns({"n": F.coalesce("n", F.lit(0)), "n_above": F.when(F.col("threshold").isNotNull(), n_above)})
    return rows.select("batch_no", "smell", "percent", "threshold", "n_above", "n", pct("n_above", "n").alias("pct"))
