"""Hand-computed study inputs: thirteen projects covering the null, boundary and
population rules, written as the four collections.  All names are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from blocklens.catalog import SMELLS
from blocklens.schemas import schema_of

T0 = dt.datetime(2016, 7, 1, tzinfo=dt.timezone.utc)

# Creator scores: a 21, b 15, c 14, e 7, z 0; there is no creator "ghost".
CREATORS = [("a", 21), ("b", 15), ("c", 14), ("e", 7), ("z", 0)]

# _id, creator, original, script, bloc, varCount, customBlockCount, US.count, DC.count, SO.avg
# (project 13 has no report row)
PROJECTS = [
    (1, "a", 1, 2, 100.0, 0, 0, 0, 0, 0.75),
    (2, "a", 2, 1, 300.0, 2, 1, 2, 6, 0.25),
    (3, "b", 3, 2, 500.0, 1, 0, 1, None, 0.5),
    (4, "b", 4, 1, 100.0, None, 0, None, 4, None),
    (5, "c", 5, 1, 1000.0, 3, 2, 5, 10, 0.125),
    (6, "e", 6, 1, 299.0, 0, 0, 3, 0, 1.0),
    (7, "a", 1, 1, 50.0, 1, 0, 0, 0, 1.0),
    (8, "a", None, 1, 50.0, 1, 0, 0, 0, 1.0),
    (9, "a", 9, 0, 0.0, 0, 0, 0, 0, None),
    (10, "z", 10, 1, 50.0, 1, 0, 0, 0, 1.0),
    (11, "ghost", 11, 1, 50.0, 1, 0, 0, 0, 1.0),
    (12, "a", 12, 1, 0.0, 0, 0, 0, 0, None),
    (13, "a", 13, 1, 50.0, 1, 0, None, None, 1.0),
]
NO_REPORT = {13}


def _report(pid, us, dc, when):
    row = {"_id": pid, "analyzed_at": when}
    for s in SMELLS:
        row[s] = {"count": 0}
    row["US"] = {"count": us}
    row["DC"] = None if dc is None and pid == 3 else {
        "count": dc, "groupSize": None, "instanceSize": None, "interSpriteClone": 0, "sameSpriteClone": dc,
    }
    for s in ("DV", "HCMS", "TFGS", "TLS", "UC", "UN"):
        fields = schema_of("reports")[s].dataType.fieldNames()
        row[s] = {f: (0 if f == "count" else None) for f in fields}
    return row


def collections(spark: SparkSession, projects=PROJECTS, creators=CREATORS):
    """The four collections as DataFrames, with a repeated row and an older re-crawl
    and re-analysis that must lose to the current ones."""
    meta, reports, metrics = [], [], []
    for pid, creator, original, script, bloc, var, custom, us, dc, so in projects:
        when = T0 + dt.timedelta(days=pid)
        meta.append((pid, creator, original, f"project {pid}", T0, T0, None, when))
        if pid not in NO_REPORT:
            reports.append(_report(pid, us, dc, when))
        per_script = [int(bloc // max(script, 1)) if bloc == bloc else 0] * script if script else []
        metrics.append(
            {
                "_id": pid,
                "PS": {"bloc": bloc, "blocPerScript": per_script, "blocPerSprite": per_script, "script": script, "script_length": None, "sprite": 1},
                "PE": {"customBlockCount": custom, "varCount": var},
                "MS": {"total": None},
                "SO": {"avg": so, "purity_vals": [so] if so is not None else []},
                "SCI": {"impurity_vals": []},
                "analyzed_at": when,
            }
        )
    # An exact repeat, an older crawl pointing elsewhere, and an older report.
    meta.append(meta[0])
    meta.append((1, "b", 999, "old title", T0, T0, None, T0))
    old = _report(2, 99, 99, T0)
    reports.append(old)
    reports.append(reports[0])
    m_schema, r_schema = schema_of("metrics"), schema_of("reports")
    md = spark.createDataFrame(meta, schema_of("project_metadata"))
    rp = spark.createDataFrame([tuple(r[f] for f in r_schema.fieldNames()) for r in reports], r_schema)
    mt = spark.createDataFrame([tuple(r[f] for f in m_schema.fieldNames()) for r in metrics], m_schema)
    cr = spark.createDataFrame(
        [(name, {"total": total, **{k: None for k in ("abstraction", "parallelism", "logic", "synchronization", "flowControl", "userInteractivity", "dataRepresentation")}}, T0) for name, total in creators],
        schema_of("creators"),
    )
    return md, rp, mt, cr


def write_collections(spark: SparkSession, folder: str, **kw) -> str:
    md, rp, mt, cr = collections(spark, **kw)
    for name, df in (("project_metadata", md), ("reports", rp), ("metrics", mt), ("creators", cr)):
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
