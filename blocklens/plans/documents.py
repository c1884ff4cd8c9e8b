"""Document queries: templates, raw JSON scans, legacy import, merges and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.catalog import SMELLS
from blocklens.operators.current import latest_per_key
from blocklens.plans.study import Study
from blocklens.schemas import REPORTS_DDL, parse_ddl, schema_of
from blocklens.session import table_path, work_location
from blocklens.sources.bson import write_bson_file
from blocklens.sources.collections import load_inputs, read_collection, read_result, read_table, write_collection, write_results
from blocklens.sources.legacy import import_legacy
from blocklens.sources.published import new_table, publish, published
from blocklens.sources.templates import conform_documents, is_json_object, template_leaves, template_schema, trimmed

# JSON timestamps written and read with microseconds, so that a round trip keeps them.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def template_schema_query(spark: SparkSession, location: str) -> DataFrame:
    return template_leaves(spark, read_table(spark, location, "templates"))


def template_scan(spark: SparkSession, location: str) -> DataFrame:
    """Raw report documents conformed to the schema of the reports sample document."""
    schema = template_schema(spark, read_table(spark, location, "templates"), "reports")
    rows = conform_documents(read_table(spark, location, "report_docs"), "doc", schema)
    front = [c for c in ("_id",) if c in rows.columns]
    return rows.select(*front, *[c for c in rows.columns if c not in front])


def inferred_scan(spark: SparkSession, location: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Raw report documents scanned with a schema inferred from the documents.

    Lines that are not one JSON object are left out; the rest are written as text
    lines and read back by the JSON source with schema inference."""
    docs = read_table(spark, location, "report_docs").where(is_json_object(F.col("doc")))
    path = work_location(spark, "inferred-scan")
    docs.select(trimmed(F.col("doc")).alias("value")).write.mode("overwrite").text(path)
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(path)


def legacy_import_job(spark: SparkSession, docs: DataFrame, target: str) -> DataFrame:
    """Write the imported legacy reports to ``target/imported`` and the unusable lines
    with their reason to ``target/quarantine``; return the imported table."""
    imported, quarantine = import_legacy(docs)
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    imported.write.mode("overwrite").parquet(f"{target}/imported")
    return spark.read.schema(parse_ddl(REPORTS_DDL)).parquet(f"{target}/imported")


def legacy_report_import(spark: SparkSession, location: str) -> DataFrame:
    return legacy_import_job(spark, read_table(spark, location, "report_docs"), work_location(spark, "legacy-import"))


def merge_reports(reports: DataFrame, imported: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One current report per _id: latest analyzed_at wins (null counts earliest); at
    equal times a reports row beats the stored table, which beats an imported row."""
    cols = [f.name for f in parse_ddl(REPORTS_DDL).fields]
    parts = [reports.select(*cols).withColumn("_rank", F.lit(2)), imported.select(*cols).withColumn("_rank", F.lit(0))]
    if existing is not None:
        parts.append(existing.select(*cols).withColumn("_rank", F.lit(1)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return latest_per_key(union, "_id", ["analyzed_at", "_rank"], cols)


def upsert_reports_job(spark: SparkSession, reports: DataFrame, imported: DataFrame, table: str, folder: str) -> DataFrame:
    """Merge into the published table of current reports, whose files lie in ``folder``, and return it."""
    publish({table: merge_reports(reports, imported, published(spark, table))}, folder)
    return published(spark, table)


def report_upsert(spark: SparkSession, location: str) -> DataFrame:
    work = work_location(spark, "report-upsert")
    imported = legacy_import_job(spark, read_table(spark, location, "report_docs"), f"{work}/legacy")
    return upsert_reports_job(spark, read_table(spark, location, "reports"), imported, new_table("current_reports"), work)


def detector_diff(current: DataFrame, legacy: DataFrame, smells=SMELLS) -> DataFrame:
    """Per smell, compare counts of two detectors on projects both analysed."""
    cur = latest_per_key(current.select("_id", "analyzed_at", *[F.col(f"{s}.count").alias(f"c_{s}") for s in smells]), "_id", "analyzed_at")
    old = latest_per_key(legacy.select("_id", "analyzed_at", *[F.col(f"{s}.count").alias(f"l_{s}") for s in smells]), "_id", "analyzed_at")
    pairs = cur.join(old, "_id", "inner")
    aggs = []
    for s in smells:
        both = F.col(f"c_{s}").isNotNull() & F.col(f"l_{s}").isNotNull()
        aggs += [
            F.count_if(both).alias(f"_n_{s}"),
            F.count_if(both & (F.col(f"c_{s}") == F.col(f"l_{s}"))).alias(f"_e_{s}"),
            F.avg(F.when(both, (F.col(f"c_{s}") - F.col(f"l_{s}")).cast("double"))).alias(f"_d_{s}"),
        ]
    wide = pairs.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("smell"),
                F.col(f"_n_{s}").cast("bigint").alias("n_pairs"),
                F.col(f"_e_{s}").cast("bigint").alias("n_equal"),
                F.col(f"_d_{s}").alias("mean_diff"),
            )
            for s in smells
        ]
    )
    return wide.select(F.explode(entries).alias("_e")).select("_e.*")


def detector_version_diff(spark: SparkSession, location: str) -> DataFrame:
    imported, _ = import_legacy(read_table(spark, location, "report_docs"))
    return detector_diff(read_table(spark, location, "reports"), imported)


def collection_roundtrip(spark: SparkSession, location: str, fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Write metrics to a document collection and scan it back with the metrics schema."""
    opts = {"timestampFormat": JSON_TIME_FORMAT} if fmt == "json" else {}
    opts.update(options or {})
    target = work_location(spark, "collection-roundtrip")
    write_collection(read_table(spark, location, "metrics"), target, fmt=fmt, options=opts)
    return read_collection(spark, target, fmt=fmt, schema=schema_of("metrics"), options=opts)


def keyed_collection_scan(spark: SparkSession, location: str, fmt: str = "json") -> DataFrame:
    """Write metrics to a document collection and scan it back as (key, value) pairs,
    the key being each document's _id."""
    opts = {"timestampFormat": JSON_TIME_FORMAT} if fmt == "json" else {}
    target = work_location(spark, "keyed-collection")
    write_collection(read_table(spark, location, "metrics"), target, fmt=fmt, options=opts)
    return read_collection(spark, target, fmt=fmt, schema=schema_of("metrics"), options=opts, keyed=True)


def results_roundtrip(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Publish smell_prevalence twice under its name and read it back."""
    target = work_location(spark, "results")
    study = Study(load_inputs(spark, location))
    prevalence = study.smell_prevalence()
    write_results({"smell_prevalence": prevalence}, target, fmt)
    write_results({"smell_prevalence": prevalence}, target, fmt)
    return read_result(spark, target, "smell_prevalence", prevalence.schema, fmt)


# Result tables written by the full study run, in order.
REPORT_TABLES = (
    "dataset_summary", "smell_prevalence", "weighted_histogram", "smell_thresholds", "smell_risk", "risk_table",
    "dead_code_means", "duplication_means", "clone_comparison", "readability_means", "complexity_means",
    "purity_means", "script_length_percentiles", "purity_percentiles", "low_purity_share",
)


def run_study(spark: SparkSession, source: str, target: str, fmt: str = "parquet", parallelism: int = 4, source_format: str = "parquet") -> DataFrame:
    """The full study from the four raw collections to published result tables.

    ``source`` is a folder of tables or dump files, or with the ``source_format`` mongodb
    the database that a location like ``mongodb://host/db`` names.
    All results share one assembly, written once as Parquet under the checkpoint
    folder (so a lost executor never recomputes it from the raw
    collections), and the small threshold table is kept for the risk results.  The
    fifteen tables replace those of an earlier run.  Returns the published risk table.
    """
    study = Study(load_inputs(spark, source, source_format), arrays=True, materialize=True)
    study.thresholds = study.thresholds.persist()
    results = {
        "dataset_summary": study.dataset_summary(),
        "smell_prevalence": study.smell_prevalence(),
        "weighted_histogram": study.weighted_histogram(),
        "smell_thresholds": study.smell_thresholds(),
        "smell_risk": study.smell_risk(),
        "risk_table": study.risk_table(),
        "dead_code_means": study.category_means("dead code"),
        "duplication_means": study.category_means("duplication"),
        "clone_comparison": study.clone_comparison(),
        "readability_means": study.category_means("readability"),
        "complexity_means": study.category_means("complexity"),
        "purity_means": study.purity_means(),
        "script_length_percentiles": study.script_length_percentiles(),
        "purity_percentiles": study.purity_percentiles(),
        "low_purity_share": study.low_purity_share(),
    }
    schema = results["risk_table"].schema
    write_results(results, target, fmt, parallelism)
    study.thresholds.unpersist()
    return read_result(spark, target, "risk_table", schema, fmt)


def dump_collections(spark: SparkSession, location: str, target: str) -> None:
    """Write the four collections as one dump file each, with the current row of every key."""
    for name, order in (("project_metadata", "crawled_at"), ("reports", "analyzed_at"), ("metrics", "analyzed_at"), ("creators", None)):
        rows = read_table(spark, location, name)
        write_bson_file(latest_per_key(rows, "_id", order, rows.columns) if order else rows, table_path(target, name, "bson"))


def study_from_dump(spark: SparkSession, location: str) -> DataFrame:
    """Dump the collections, then run the study on nothing but the dump files."""
    work = work_location(spark, "dump")
    dump_collections(spark, location, work)
    return run_study(spark, work, f"{work}-results", source_format="bson")


def smell_study_report(spark: SparkSession, location: str) -> DataFrame:
    return run_study(spark, location, work_location(spark, "study-report"))
