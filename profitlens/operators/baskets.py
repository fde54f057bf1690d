"""Items that are bought together more often than by chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Baskets whose trees one task builds at once.
BASKETS_IN_TASK = 100_000
RULES = "bought array<string>, also string, orders bigint, confidence double, lift double"


def bought_together(baskets: DataFrame, items: str = "items", fewest: int = 2, one_in: int = 10_000) -> DataFrame:
    """``bought, also, orders, confidence, lift`` for every frequent set and item in it.

    ``items`` holds a basket's distinct items. A set is frequent when at least
    ``fewest`` baskets, and one in ``one_in`` of all, contain it. The frequent
    sets come from Spark's parallel FP-growth: each task grows the tree of its
    own group of items, so no task sees all baskets. The number of groups grows
    with the number of baskets, so a task's trees do not. ``baskets`` is read twice.
    """
    n = baskets.count()
    needed = max(fewest, -(-n // one_in))
    if needed > n:
        return baskets.sparkSession.createDataFrame([], RULES)
    # Half a basket less, so that rounding the share back to a count gives exactly ``needed``.
    parts = max(baskets.sparkSession.sparkContext.defaultParallelism, -(-n // BASKETS_IN_TASK))
    growth = FPGrowth(itemsCol=items, minSupport=(needed - 0.5) / n, minConfidence=0.0, numPartitions=parts)
    rules = growth.fit(baskets.repartition(parts)).associationRules
    return rules.select(
        F.sort_array("antecedent").alias("bought"), F.element_at("consequent", 1).alias("also"),
        F.round(F.col("support") * n).cast("bigint").alias("orders"), "confidence", "lift",
    )
