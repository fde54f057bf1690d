"""Feature preparation: vectors, standardization and target encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators.cleaning import normalized_category
from profitlens.operators.results import collect_bounded


def safe_names(features: Sequence[str]) -> list[str]:
    """Positional aliases, since ML stages reject dotted names."""
    return [f"_f{i}" for i in range(len(features))]


def with_safe_features(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the features as doubles under positional names."""
    aliased = [F.col(f"`{f}`").cast("double").alias(a) for f, a in zip(features, safe_names(features))]
    return df.select(*[F.col(f"`{c}`") for c in keep], *aliased)


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Packs the (aliased) feature columns; a null or NaN raises, never a silent zero."""
    return VectorAssembler(inputCols=safe_names(features), outputCol=output, handleInvalid="error")


def assemble(df: DataFrame, features: Sequence[str], label: str, key: str = "row_id") -> DataFrame:
    """(key, features array<double>, label) for each row."""
    safe = with_safe_features(df, features, keep=[key, label])
    vec = assembler(features, "vec").transform(safe)
    return vec.select(key, vector_to_array("vec").alias("features"), F.col(f"`{label}`").cast("double").alias("label"))


def fit_scaler(train: DataFrame, features: Sequence[str]):
    """Mean and sample standard deviation of each feature over ``train``."""
    safe = assembler(features, "raw").transform(with_safe_features(train, features))
    return StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True).fit(safe)


def scaler_rows(model, features: Sequence[str]) -> list[tuple[str, float, float]]:
    """(feature, mean, sample stddev) rows of a fitted scaler."""
    return [(f, float(m), float(s)) for f, m, s in zip(features, model.mean.toArray(), model.std.toArray())]


def standardize(df: DataFrame, features: Sequence[str], stats: Sequence[tuple[str, float, float]], keep=()) -> DataFrame:
    """z = (x - mean) / stddev with given statistics; 0 when the stddev is 0."""
    cols = [F.col(c) for c in keep]
    for f, mean, std in stats:
        x = F.col(f"`{f}`").cast("double")
        z = (x - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0) * x
        cols.append(z.alias(f"z_{f}"))
    return df.select(*cols)


def fit_target_encoding(train: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Mean label per normalized category of each column, plus a null-category fallback.

    One aggregate over (column, category) pairs; categories are few, so the
    partial aggregate leaves a tiny exchange even when one value dominates.
    """
    pairs = train.select(
        F.col(label).cast("double").alias("_y"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), normalized_category(c).alias("category")) for c in columns])),
    )
    per_value = (
        pairs.where(F.col("category").isNotNull())
        .groupBy("column", "category")
        .agg(F.avg("_y").alias("encoding"), F.count(F.lit(1)).alias("rows"))
    )
    overall = train.agg(F.avg(F.col(label).cast("double")).alias("encoding"), F.count(F.lit(1)).alias("rows"))
    fallback = overall.select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"),
        F.lit(None).cast("string").alias("category"),
        "encoding",
        "rows",
    )
    return per_value.unionByName(fallback)


def apply_target_encoding(df: DataFrame, encodings: DataFrame, columns: Sequence[str], prefix: str = "te_",
                          names: dict[str, str] | None = None) -> DataFrame:
    """Replace each category by its encoding; null or unseen values get the fallback.

    ``encodings`` should be a written table (it is read once per column), so
    that the planner knows its bytes and chooses the join by them. The
    fallbacks are one number per column, read to the driver.
    """
    names = names or {}
    fallback = {
        r["column"]: r["encoding"]
        for r in collect_bounded(
            encodings.where(F.col("category").isNull() & F.col("column").isin(*columns)), len(columns)
        )
    }
    out = df
    for c in columns:
        known = encodings.where((F.col("column") == c) & F.col("category").isNotNull()).select(
            F.col("category").alias(f"_cat_{c}"), F.col("encoding").alias(f"_enc_{c}")
        )
        default = F.lit(fallback.get(c)).cast("double")
        out = (
            out.withColumn(f"_cat_{c}", normalized_category(c))
            .join(known, f"_cat_{c}", "left")
            .withColumn(names.get(c, f"{prefix}{c}"), F.coalesce(F.col(f"_enc_{c}"), default))
            .drop(f"_cat_{c}", f"_enc_{c}")
        )
    return out
