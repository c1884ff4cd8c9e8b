"""Tables written during a job, and state that lives as long as a Python worker."""

from __future__ import annotations

import sys
import types
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.session import work_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor repeats only what comes after it.
    """
    path = work_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, most: int) -> pd.DataFrame:
    """At most ``most`` rows, drawn by a hash of ``key``, to fit a model on.

    Tasks send the driver about a tenth more than that in all, however many they are.
    """
    scale = 1 << 40
    share = min(scale, int(1.1 * most / max(rows.count(), 1) * scale) + 1)
    drawn = rows.where(F.pmod(F.xxhash64(F.lit(3), key), F.lit(scale)) < share)
    return drawn.orderBy(F.xxhash64(key), *rows.columns).limit(most).toPandas()


def worker_state(key: Any, build) -> Any:
    """``build()`` once per Python worker process and key; later tasks reuse the value.

    Task code is shipped by value, which gives every task fresh module globals, so
    the state hangs on a module entry of the process instead.
    """
    module = sys.modules.setdefault("_blocklens_worker_state", types.ModuleType("_blocklens_worker_state"))
    values = module.__dict__.setdefault("values", {})
    if key not in values:
        values[key] = build()
    return values[key]
