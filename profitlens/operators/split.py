"""Train/test splits chosen by a seeded hash of the row key.

Membership depends only on the key and the seed, never on row order or
partitioning, and any SQL engine can recompute it from ``md5``.
"""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.keys import holdout_threshold, split_hash
from profitlens.operators.selection import kth_smallest
from profitlens.session import new_run_dir

SPLIT = "split"


def weighted_split(lines: DataFrame, key: str = "row_id", seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """'test' when the key's hash falls below ``test_fraction`` of the hash space."""
    h = split_hash(key, seed)
    return lines.withColumn(
        SPLIT, F.when(h < F.lit(holdout_threshold(test_fraction)), "test").otherwise("train")
    )


def exact_split(lines: DataFrame, key: str = "row_id", seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` test rows: the smallest (hash, key) pairs.

    No global sort: the boundary hash comes from the bucket-narrowing
    selection, and only rows that share the boundary hash (a handful, as it is
    a 32-bit hash of distinct keys) are ordered by key. The input is read
    several times, so it is written once as a Parquet table in the shared
    folder; the selection rounds then scan only the hash column.
    """
    path = new_run_dir(lines.sparkSession, "exact_split")
    lines.withColumn("_h", split_hash(key, seed)).write.parquet(path)
    hashed = lines.sparkSession.read.parquet(path)
    stats = hashed.agg(F.count(F.lit(1)), F.min("_h"), F.max("_h")).first()
    n = stats[0]
    k = math.ceil(Fraction(str(test_fraction)) * n) if n else 0
    if k == 0:
        cond = F.lit(False)
    elif k >= n:
        cond = F.lit(True)
    else:
        values = hashed.select(F.lit(0).alias("g"), F.col("_h").cast("double").alias("v"))
        bounds = {0: (n, float(stats[1]), float(stats[2]))}
        hit = kth_smallest(values, "g", "v", [(0, k)], buckets=65536, bounds=bounds)[(0, k)]
        boundary = int(hit.value)
        if hit.rank_in_ties == hit.ties:
            cond = F.col("_h") <= boundary
        else:
            # Rows sharing the boundary hash (a rare 32-bit collision) are ordered by key.
            ties = hashed.where(F.col("_h") == boundary).select(key).orderBy(key).limit(hit.rank_in_ties)
            last_key = ties.agg(F.max(key)).first()[0]
            cond = (F.col("_h") < boundary) | ((F.col("_h") == boundary) & (F.col(key) <= F.lit(last_key)))
    return hashed.withColumn(SPLIT, F.when(cond, "test").otherwise("train")).drop("_h")
