"""Replacements for identifying values that only the holder of a secret can recompute.

They are column expressions: equal values get equal replacements in every table, and the
same secret gives the same ones at any later time.  Keys derived from the secret stand in
the query's plan, so event logs and plan dumps of such a job must stay private.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW = 0xFFFFFFFF


def _key(secret: str, purpose: str) -> str:
    return hmac.new(secret.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def replaced_name(name: Column, secret: str) -> Column:
    """A keyed hash of the exact name, as 64 hexadecimal digits; null stays null."""
    key = F.lit(_key(secret, "name"))
    return F.sha2(F.concat(key, F.sha2(F.concat(key, name), 256)), 256)


def replaced_id(number: Column, secret: str, rounds: int = 6) -> Column:
    """Another 64-bit integer for each 64-bit integer; null stays null.

    A Feistel network permutes all 64-bit integers, so different ids never meet.
    """
    keys = F.array(*[F.lit(_key(secret, f"id {i}")) for i in range(rounds)])
    halves = F.struct(F.shiftrightunsigned(number, 32).alias("high"), number.bitwiseAND(F.lit(_LOW)).alias("low"))

    def mixed(pair: Column, key: Column) -> Column:
        digest = F.sha2(F.concat(key, pair["low"].cast("string")), 256)
        noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        return F.struct(pair["low"].alias("high"), pair["high"].bitwiseXOR(noise).alias("low"))

    return F.aggregate(keys, halves, mixed, lambda pair: F.shiftleft(pair["high"], 32).bitwiseOR(pair["low"]))
