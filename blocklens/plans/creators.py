"""Creator jobs: decoding re-assessed creators from BSON dumps and merging them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.operators.current import latest_per_key
from blocklens.schemas import MASTERY_FIELDS, SUB_SCORES, parse_ddl, schema_of
from blocklens.session import work_location
from blocklens.sources.bson import decode_to_schema, read_bson, read_bson_documents, write_bson
from blocklens.sources.collections import read_table, to_pairs
from blocklens.sources.published import new_table, publish, published

# Shape of a re-assessed creator document in a dump.
DUMP_DOCUMENT_DDL = (
    "_id string, mastery struct<" + ",".join(f"{f}:bigint" for f in MASTERY_FIELDS) + ">, updated timestamp, isTeacher boolean"
)
DECODED_COLUMNS = ("dump_file", "byte_offset", "creator", "mastery_total", *SUB_SCORES, "updated", "is_teacher")
MERGED_DDL = (
    "creator string, mastery_total bigint, " + ", ".join(f"{s} bigint" for s in SUB_SCORES) + ", as_of timestamp, source string"
)


def decode_creator_dump(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded creators, quarantine) from raw dump documents.

    A document is well-formed when its length prefix matches its bytes, it ends with
    a zero byte, every element decodes and ``_id`` is a string.  The quarantine holds
    dump_file, byte_offset and the reason of each malformed document.
    """
    decoded = decode_to_schema(raw, parse_ddl(DUMP_DOCUMENT_DDL), required_strings=("_id",))
    good = decoded.where(F.col("error").isNull()).select(
        "dump_file",
        "byte_offset",
        F.col("_id").alias("creator"),
        F.col("mastery.total").alias("mastery_total"),
        *[F.col(f"mastery.{s}").alias(s) for s in SUB_SCORES],
        "updated",
        F.col("isTeacher").alias("is_teacher"),
    )
    bad = decoded.where(F.col("error").isNotNull()).select("dump_file", "byte_offset", F.col("error").alias("reason"))
    return good, bad


def creator_dump_job(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write the decoded table and the quarantine under ``target``; return the decoded table."""
    good, bad = decode_creator_dump(raw)
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    good.write.mode("overwrite").parquet(f"{target}/decoded")
    return spark.read.parquet(f"{target}/decoded").select(*DECODED_COLUMNS)


def creator_dump_ingest(spark: SparkSession, location: str) -> DataFrame:
    return creator_dump_job(spark, read_table(spark, location, "creator_dump"), work_location(spark, "creator-dump"))


def merge_creators(creators: DataFrame, decoded: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per creator name across the creators table and the decoded dump: the
    latest time wins; at equal times the table row wins, then the document with the
    greater (dump_file, byte_offset)."""
    table = creators.select(
        F.col("_id").alias("creator"),
        F.col("mastery.total").alias("mastery_total"),
        *[F.col(f"mastery.{s}").alias(s) for s in SUB_SCORES],
        F.col("assessed_at").alias("as_of"),
        F.lit("table").alias("source"),
        F.lit(2).alias("_rank"),
        F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("bigint").alias("_offset"),
    )
    dump = decoded.select(
        "creator", "mastery_total", *SUB_SCORES,
        F.col("updated").alias("as_of"),
        F.lit("dump").alias("source"),
        F.lit(0).alias("_rank"),
        F.col("dump_file").alias("_file"),
        F.col("byte_offset").alias("_offset"),
    )
    union = table.unionByName(dump)
    if existing is not None:
        union = union.unionByName(
            existing.select(
                *[f.name for f in parse_ddl(MERGED_DDL).fields],
                F.when(F.col("source") == "table", F.lit(2)).otherwise(F.lit(0)).alias("_rank"),
                F.lit(None).cast("string").alias("_file"),
                F.lit(None).cast("bigint").alias("_offset"),
            )
        )
    cols = [f.name for f in parse_ddl(MERGED_DDL).fields]
    return latest_per_key(union, "creator", ["as_of", "_rank", "_file", "_offset"], cols)


def refresh_creators_job(spark: SparkSession, creators: DataFrame, decoded: DataFrame, table: str, folder: str) -> DataFrame:
    """Merge into the published table of creators, whose files lie in ``folder``, and return it."""
    publish({table: merge_creators(creators, decoded, published(spark, table))}, folder)
    return published(spark, table)


def creator_refresh_merge(spark: SparkSession, location: str) -> DataFrame:
    decoded, _ = decode_creator_dump(read_table(spark, location, "creator_dump"))
    return refresh_creators_job(spark, read_table(spark, location, "creators"), decoded, new_table("creators"), work_location(spark, "creators-merged"))


def bson_roundtrip_job(spark: SparkSession, creators: DataFrame, target: str) -> DataFrame:
    """Export creators as BSON dump files in parallel and scan them back."""
    write_bson(creators.select("_id", "mastery", "assessed_at"), target)
    decoded = decode_to_schema(read_bson(spark, target), schema_of("creators"), keep=())
    return decoded.where(F.col("error").isNull()).select("_id", "mastery", "assessed_at")


def bson_export_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    return bson_roundtrip_job(spark, read_table(spark, location, "creators"), work_location(spark, "bson-export"))


def bson_keyed_scan(spark: SparkSession, location: str) -> DataFrame:
    """Export creators as (key, value) pairs to BSON dump files and scan them back
    as pairs keyed by _id."""
    target = work_location(spark, "bson-keyed")
    write_bson(to_pairs(read_table(spark, location, "creators").select("_id", "mastery", "assessed_at")), target, key="key")
    return read_bson_documents(spark, target, schema_of("creators"), keyed=True)
