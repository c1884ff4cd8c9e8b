"""Schemas fixed by example: a sample document per collection decides the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blocklens.session import work_location


# Only what the JSON standard allows: no single quotes, and texts such as "NaN" aren't numbers.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def trimmed(text: F.Column) -> F.Column:
    """A text without white space at its ends."""
    return F.trim(text, F.lit(" \t\n\r\f\v"))


def infer_json_schema(spark: SparkSession, lines: DataFrame, column: str, name: str = "json-lines") -> T.StructType:
    """Schema that Spark's JSON reader infers from a column of JSON documents.

    The documents are written as text lines to a fresh work folder and scanned with
    the distributed JSON inference; fields come out sorted by name, integers as
    bigint, fractions as double, nulls as string and mixed numeric arrays as doubles.
    """
    path = work_location(spark, name)
    # A raw line break never stands inside a JSON string, so a blank can take its place.
    lines.select(F.translate(trimmed(F.col(column)), "\r\n", "  ").alias("value")).write.mode("overwrite").text(path)
    return spark.read.json(path).schema


def template_schema(spark: SparkSession, templates: DataFrame, collection: str) -> T.StructType:
    """The schema fixed by the sample document of one collection."""
    one = templates.where(F.col("collection") == collection).select("document")
    return infer_json_schema(spark, one, "document", f"template-{collection}")


def leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(path, type) of every leaf field in depth-first order; structs are not leaves."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaves(f.dataType, path + "."))
        else:
            out.append((path, f.dataType.simpleString()))
    return out


def _sorted(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _sorted(f.dataType), f.nullable) for f in sorted(dt.fields, key=lambda f: f.name)])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_sorted(dt.elementType), dt.containsNull)
    return dt


def template_leaves(spark: SparkSession, templates: DataFrame) -> DataFrame:
    """One row per leaf field of each template document: collection, ordinal, path, type.

    Ordinals follow depth-first order with field names sorted by code point at each
    level; the schema of each document comes from Spark's JSON inference.
    """
    names = [r["collection"] for r in templates.select("collection").distinct().collect()]
    rows = []
    for name in sorted(names):
        schema = _sorted(template_schema(spark, templates, name))
        for i, (path, typ) in enumerate(leaves(schema)):
            rows.append((name, i + 1, path, typ))
    return spark.createDataFrame(rows, "collection string, ordinal int, path string, type string")


def is_json_object(doc: F.Column) -> F.Column:
    """True when the (trimmed) text is one JSON object and nothing else.

    Spark's parser stops at the end of the first value.  Wrapped in brackets and in
    braces, a text with anything after its object is malformed in at least one of them.
    """
    text = trimmed(doc)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    nested = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "x string", STRICT)
    return F.coalesce(text.startswith("{") & (F.size(listed) == 1) & nested["x"].isNotNull(), F.lit(False))


def conform_documents(docs: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Parse JSON documents into ``schema``: values of the wrong JSON type become null,
    missing fields null and extra fields are dropped.  Lines that are not one JSON
    object give no row."""
    parsed = docs.where(is_json_object(F.col(column))).select(F.from_json(trimmed(F.col(column)), schema, STRICT).alias("_d"))
    return parsed.select(*[F.col("_d").getField(f.name).alias(f.name) for f in schema.fields])
