"""Tables that are replaced as a whole, several in one step.

The session's catalog names each table and knows the folder that holds its current rows.
New rows go to a new folder first; the catalog is pointed there when all of them are
written, so a job that fails before leaves the old tables in place.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def new_table(name: str) -> str:
    """A table name that no other run uses."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def published(spark: SparkSession, name: str) -> DataFrame | None:
    """The current rows of a table, or None while it has none."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


class Staged(NamedTuple):
    """Rows that are written but not published yet."""

    path: str
    rows: DataFrame


def stage(df: DataFrame, folder: str) -> Staged:
    """Write new rows to a folder of their own under ``folder``."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return Staged(path, df.sparkSession.read.schema(df.schema).parquet(path))


def switch(tables: dict[str, Staged]) -> None:
    """Let each named table hold the staged rows instead of its old ones."""
    for name, (path, rows) in tables.items():
        spark = rows.sparkSession
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {{place}}", place=path)
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)


def publish(tables: dict[str, DataFrame], folder: str) -> None:
    """Replace each named table by the given rows, which may be read from the old ones."""
    switch({name: stage(df, folder) for name, df in tables.items()})
