"""Import of the older detector's JSON report documents into the current layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blocklens.catalog import LEGACY_CODES, SMELLS
from blocklens.schemas import SMELL_STRUCTS, parse_ddl
from blocklens.sources.templates import STRICT, is_json_object, trimmed

_DIGITS = r"^[0-9]+$"


def _legacy_name(code: str) -> str:
    for old, new in LEGACY_CODES.items():
        if new == code:
            return old
    return code


def _as_double(dt: T.DataType) -> T.DataType:
    """The same shape with every bigint field read as double (to accept 5.0 for 5)."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _as_double(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.LongType):
        return T.DoubleType()
    return dt


def _integral(long_value: F.Column, double_value: F.Column) -> F.Column:
    """A bigint from an integral JSON number: exact from the integer parse, else from an
    integral double within the bigint range."""
    ok = (double_value == F.floor(double_value)) & (F.abs(double_value) < F.lit(9.2e18))
    return F.coalesce(long_value, F.when(ok, double_value.cast("bigint")))


def parse_legacy(docs: DataFrame, column: str = "doc") -> DataFrame:
    """Parse legacy documents.  Adds ``_id``, ``analyzed_at``, the 13 smell structs under
    their current names, and ``reason`` (null for a usable line)."""
    body = parse_ddl(", ".join(f"{_legacy_name(c)} {SMELL_STRUCTS[c]}" for c in SMELLS) + ", " + ", ".join(f"{c} {SMELL_STRUCTS[c]}" for c in LEGACY_CODES.values()))
    long_schema = T.StructType(
        [T.StructField("_id", T.LongType()), T.StructField("analyzedAt", T.StructType([T.StructField("$date", T.StringType())]))]
        + list(body.fields)
    )
    double_schema = T.StructType([T.StructField(f.name, _as_double(f.dataType)) for f in body.fields])
    id_text = T.StructType([T.StructField("_id", T.StringType())])
    id_long = T.StructType([T.StructField("_id", T.StructType([T.StructField("$numberLong", T.StringType())]))])
    text = trimmed(F.col(column))
    parsed = docs.withColumns(
        {
            "_obj": is_json_object(F.col(column)),
            "_l": F.from_json(text, long_schema, STRICT),
            "_d": F.from_json(text, double_schema, STRICT),
            "_s": F.from_json(text, id_text, STRICT),
            "_n": F.from_json(text, id_long, STRICT),
        }
    )
    id_string = F.col("_s._id")
    number_long = F.col("_n._id.$numberLong")
    from_string = F.when(F.col("_l._id").isNull() & id_string.rlike(_DIGITS) & ~F.col("_s._id").startswith("{"), F.expr("try_cast(_s._id AS bigint)"))
    from_number_long = F.when(number_long.rlike(_DIGITS), F.expr("try_cast(_n._id.`$numberLong` AS bigint)"))
    pid = F.coalesce(F.col("_l._id"), from_string, from_number_long)
    reason = (
        F.when(~F.col("_obj"), F.lit("not a JSON object"))
        .when(pid.isNull(), F.lit("missing or invalid _id"))
    )
    smells = {}
    for code in SMELLS:
        name = code
        old = _legacy_name(code)
        want = parse_ddl(f"x {SMELL_STRUCTS[code]}").fields[0].dataType
        src_l = F.coalesce(F.col(f"_l.`{old}`"), F.col(f"_l.`{code}`")) if old != code else F.col(f"_l.`{code}`")
        src_d = F.coalesce(F.col(f"_d.`{old}`"), F.col(f"_d.`{code}`")) if old != code else F.col(f"_d.`{code}`")
        fields = []
        for f in want.fields:
            if isinstance(f.dataType, T.LongType):
                fields.append(_integral(src_l.getField(f.name), src_d.getField(f.name)).alias(f.name))
            else:
                fields.append(src_l.getField(f.name).alias(f.name))
        smells[name] = F.when(src_l.isNull(), F.lit(None).cast(want)).otherwise(F.struct(*fields))
    # ISO-8601 text; one without a zone designator is read as UTC.
    stamp_text = F.col("_l.analyzedAt.`$date`")
    parsed_time = F.expr("try_cast(_l.analyzedAt.`$date` AS timestamp)")
    zone = docs.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    when = F.when(stamp_text.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"), parsed_time).otherwise(F.from_utc_timestamp(parsed_time, zone))
    out = parsed.select(
        "*",
        pid.alias("_id"),
        *[e.alias(k) for k, e in smells.items()],
        when.alias("analyzed_at"),
        reason.alias("reason"),
    )
    return out.drop("_obj", "_l", "_d", "_s", "_n")


def import_legacy(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(imported reports, quarantine) from legacy report lines.

    Imported rows carry the reports columns, one per distinct (_id, analyzed_at); when
    such lines differ, the one first by (source_file, line_no) wins.  The quarantine
    holds source_file, line_no and the reason of every unusable line.
    """
    parsed = parse_legacy(docs)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    usable = parsed.where(F.col("reason").isNull())
    payload = F.struct(*[F.col(s) for s in SMELLS])
    first = F.min_by(payload, F.struct("source_file", "line_no")).alias("_p")
    imported = usable.groupBy("_id", "analyzed_at").agg(first)
    return imported.select("_id", *[F.col(f"_p.{s}").alias(s) for s in SMELLS], "analyzed_at"), quarantine
