"""Seeded hashing of row keys, for splits that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlens.functions.numeric import as_column

HASH_SPACE = 4294967296  # 2**32: the hash is the first 8 hex digits of an md5


def split_hash(key: Column | str, seed: int | Column = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer.

    The same text hash is easy to state in any SQL engine, so a split made
    here can be reproduced outside Spark.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    text = F.concat(seed_col.cast("string"), F.lit(":"), as_column(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def holdout_threshold(test_fraction: float) -> float:
    """Rows whose hash is below this value form the test set."""
    return test_fraction * HASH_SPACE
