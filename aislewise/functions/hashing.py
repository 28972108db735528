"""Seeded, reproducible pseudo-random keys (the same digest any SQL engine with MD5 can compute)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(seed: int | str, key: Column) -> Column:
    """Lower-case MD5 hex digest of the text ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def md5_unit(seed: int | str, key: Column) -> Column:
    """The first 8 hex digits of :func:`md5_key` as an unsigned integer over 2**32, in [0, 1)."""
    head = F.substring(md5_key(seed, key), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2 ** 32))
