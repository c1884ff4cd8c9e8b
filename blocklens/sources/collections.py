"""Collection scans and sinks over file formats and the MongoDB Spark connector.

A collection location is a URI.  ``parquet``, ``json`` and ``csv`` locations are
folders of files; ``bson`` locations are dump files or folders of them; ``mongodb`` locations are handed to the public MongoDB Spark
Connector (``format("mongodb")``), which must be on the classpath.  Options given
by the caller always override options carried by the location.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blocklens.schemas import schema_of
from blocklens.session import table_path
from blocklens.sources.bson import read_bson_documents

def _location_options(uri: str, fmt: str) -> tuple[str, dict[str, str]]:
    """Split a location into (path or connection, options carried in its query string)."""
    parts = urlsplit(uri)
    options = dict(parse_qsl(parts.query))
    if fmt == "mongodb":
        # mongodb://host:port/db.collection?driver options -> connection.uri, database,
        # collection.  Driver options such as authSource belong in the connection string.
        base = f"{parts.scheme}://{parts.netloc}/" + (f"?{parts.query}" if parts.query else "")
        database, _, collection = parts.path.lstrip("/").partition(".")
        named = {"database": database, "collection": collection}
        return base, {"connection.uri": base} | {k: v for k, v in named.items() if v}
    if parts.query:
        return uri.split("?", 1)[0], options
    return uri, {}


def mongodb_options(uri: str, options: dict[str, str] | None = None) -> dict[str, str]:
    """Reader/writer options for a ``mongodb://host/db.collection`` location; caller options win."""
    _, opts = _location_options(uri, "mongodb")
    opts.update(options or {})
    return opts


def read_collection(
    spark: SparkSession,
    uri: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    options: dict[str, str] | None = None,
    keyed: bool = False,
    sampling_ratio: float | None = None,
) -> DataFrame:
    """Scan the documents of one collection.

    With a ``schema`` the documents are conformed to it (missing fields null, extra
    fields dropped); without one the schema is inferred from the data, sampling
    ``sampling_ratio`` of it for JSON.  ``keyed=True`` returns (key, value) pairs,
    the key being the document's ``_id`` and the value the whole document.
    """
    path, opts = _location_options(uri, fmt)
    opts.update(options or {})
    if fmt == "bson":
        return read_bson_documents(spark, path, schema, keyed)
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "json" and sampling_ratio is not None:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    df = reader.load() if fmt == "mongodb" else reader.load(path)
    return to_pairs(df) if keyed else df


def to_pairs(df: DataFrame, key: str = "_id") -> DataFrame:
    """(key, value) pairs: the document key and the whole document as a struct."""
    return df.select(F.col(key).alias("key"), F.struct(*[F.col(c) for c in df.columns]).alias("value"))


def from_pairs(df: DataFrame, key: str = "key", value: str = "value", key_field: str = "_id") -> DataFrame:
    """Bare documents from (key, value) pairs; a non-null key becomes the document's ``_id``."""
    fields = [f.name for f in df.schema[value].dataType.fields]
    cols = []
    for name in fields:
        if name == key_field:
            cols.append(F.coalesce(F.col(key), F.col(f"{value}.{name}")).alias(name))
        else:
            cols.append(F.col(f"{value}.{name}").alias(name))
    if key_field not in fields:
        cols.insert(0, F.col(key).alias(key_field))
    return df.select(*cols)


def write_collection(
    df: DataFrame,
    uri: str,
    fmt: str = "parquet",
    key: str | None = None,
    options: dict[str, str] | None = None,
    mode: str | None = None,
) -> None:
    """Write a table to a collection.  Input is bare documents, or pairs when ``key``
    names the key column of a (key, value) frame.  Empty input is allowed.

    By default a database collection gains the documents and keeps what it holds, and a
    folder of files is replaced; ``mode`` "append" or "overwrite" says otherwise."""
    if key is not None:
        df = from_pairs(df, key=key)
    path, opts = _location_options(uri, fmt)
    opts.update(options or {})
    writer = df.write.format(fmt).mode(mode or ("append" if fmt == "mongodb" else "overwrite")).options(**opts)
    if fmt == "mongodb":
        writer.save()
    else:
        writer.save(path)


@dataclass(frozen=True)
class StudyInputs:
    """The four raw collections of the study, read with declared schemas."""

    metadata: DataFrame
    reports: DataFrame
    metrics: DataFrame
    creators: DataFrame


def read_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one named input table with its declared schema."""
    return read_collection(spark, table_location(location, table, fmt), fmt, schema_of(table))


def table_location(location: str, table: str, fmt: str) -> str:
    """Where a table lies: a file in a folder, or a collection of a ``mongodb://host/db`` location."""
    if fmt != "mongodb":
        return table_path(location, table, fmt)
    parts = urlsplit(location)
    return parts._replace(path=f"/{parts.path.strip('/')}.{table}").geturl()


def load_inputs(spark: SparkSession, location: str, fmt: str = "parquet") -> StudyInputs:
    """Read the four collections from a folder holding ``<name>.<fmt>`` tables, or with
    ``fmt="mongodb"`` from the database that a ``mongodb://host/db?options`` location names."""
    return StudyInputs(
        metadata=read_table(spark, location, "project_metadata", fmt),
        reports=read_table(spark, location, "reports", fmt),
        metrics=read_table(spark, location, "metrics", fmt),
        creators=read_table(spark, location, "creators", fmt),
    )


def write_results(results: dict[str, DataFrame], location: str, fmt: str = "parquet", parallelism: int = 1) -> dict[str, str]:
    """Publish named result tables under ``location/<name>``, replacing any earlier
    result of that name (never appending).  With ``parallelism`` above one, several
    tables are written at once as concurrent Spark jobs.  Returns the paths written."""
    from concurrent.futures import ThreadPoolExecutor

    def publish(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        path = f"{location.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(path)
        return name, path

    if parallelism <= 1:
        return dict(publish(item) for item in results.items())
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(pool.map(publish, results.items()))


def read_result(spark: SparkSession, location: str, name: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a published result table with its schema."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(f"{location.rstrip('/')}/{name}")
