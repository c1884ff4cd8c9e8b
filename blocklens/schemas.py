"""Declared schemas of the study's collections.  Reads never infer these."""

from __future__ import annotations

from pyspark.sql import types as T

_COUNT = "struct<count:bigint>"

SMELL_STRUCTS: dict[str, str] = {
    "BCW": _COUNT,
    "BVS": _COUNT,
    "DC": "struct<count:bigint,groupSize:double,instanceSize:double,interSpriteClone:bigint,sameSpriteClone:bigint>",
    "DV": "struct<count:bigint,groupSize:double,numberCount:bigint,stringCount:bigint,stringLength:double>",
    "HCMS": "struct<count:bigint,groupSize:double>",
    "TFGS": "struct<count:bigint,size:double>",
    "TLS": "struct<count:bigint,size:double>",
    "UBC": _COUNT,
    "UC": "struct<count:bigint,nonHatCount:bigint,unMatchedMessageCount:bigint>",
    "UCB": _COUNT,
    "UN": "struct<count:bigint,message:bigint,sprite:bigint>",
    "US": _COUNT,
    "UV": _COUNT,
}

REPORT_BODY_DDL = ", ".join(f"{code} {ddl}" for code, ddl in SMELL_STRUCTS.items())

REPORTS_DDL = f"_id bigint, {REPORT_BODY_DDL}, analyzed_at timestamp"

METRICS_DDL = (
    "_id bigint, "
    "PS struct<bloc:double,blocPerScript:array<bigint>,blocPerSprite:array<bigint>,"
    "script:bigint,script_length:double,sprite:bigint>, "
    "PE struct<customBlockCount:bigint,varCount:bigint>, "
    "MS struct<total:bigint>, "
    "SO struct<avg:double,purity_vals:array<double>>, "
    "SCI struct<impurity_vals:array<double>>, "
    "analyzed_at timestamp"
)

METADATA_DDL = (
    "_id bigint, creator string, original bigint, title string, created timestamp, "
    "modified timestamp, shared timestamp, crawled_at timestamp"
)

MASTERY_FIELDS: tuple[str, ...] = (
    "total", "abstraction", "parallelism", "logic", "synchronization",
    "flowControl", "userInteractivity", "dataRepresentation",
)
SUB_SCORES: tuple[str, ...] = MASTERY_FIELDS[1:]

CREATORS_DDL = (
    "_id string, mastery struct<" + ",".join(f"{f}:bigint" for f in MASTERY_FIELDS) + ">, "
    "assessed_at timestamp"
)

REPORT_DOCS_DDL = "source_file string, line_no bigint, doc string"
CREATOR_DUMP_DDL = "dump_file string, byte_offset bigint, document binary"
SMELL_CATALOG_DDL = "code string, name string, category string, measure string, legacy_code string"
TEMPLATES_DDL = "collection string, document string"

DELIVERIES_DDL = "delivery_id bigint, batch_no bigint, collection string, landing_file string, file_row bigint, _id bigint, analyzed_at timestamp"

TABLE_DDL: dict[str, str] = {
    "project_metadata": METADATA_DDL,
    "reports": REPORTS_DDL,
    "metrics": METRICS_DDL,
    "creators": CREATORS_DDL,
    "report_docs": REPORT_DOCS_DDL,
    "creator_dump": CREATOR_DUMP_DDL,
    "smell_catalog": SMELL_CATALOG_DDL,
    "templates": TEMPLATES_DDL,
    "deliveries": DELIVERIES_DDL,
}


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a named input table."""
    return T._parse_datatype_string(TABLE_DDL[table])


def parse_ddl(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T._parse_datatype_string(ddl)
