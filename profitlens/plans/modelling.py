"""Modelling jobs: splits, feature preparation, least squares and the forest.

Clean lines are the order lines counted once per ``row_id`` whose sales,
quantity, discount and profit are all present. The batch regression job uses
the hash split of about 80/20; the training session uses an exact 20%
hold-out. Every job splits and fits on the table as it is when the job runs.
"""

from __future__ import annotations

from collections.abc import Sequence
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitlens.operators import cleaning, features, full_depth, grid_forest, models, ranges, split
from profitlens.operators.roles import check_roles
from profitlens.functions.formatting import format_fixed
from profitlens.session import new_run_dir
from profitlens.sources.tables import FEATURES, LABEL, MEASURES, order_lines

SEED = 42
TEST_FRACTION = 0.2
CATEGORY_COLUMNS = ["ship_mode", "segment", "market_region"]
ENCODED_NAMES = {"ship_mode": "te_ship_mode", "segment": "te_segment", "market_region": "te_region"}

# Forest settings of the training session: 200 trees, every feature at each
# split. Of the depths that forest_depth_sweep tries, 4 predicts held-out lines best on
# large tables; a few hundred lines favour deeper trees by a small margin.
FOREST_TREES = 200
FOREST_DEPTH = 4


def clean_lines(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Distinct order lines whose four measures are present, plus ``keep`` columns."""
    return cleaning.complete_lines(order_lines(spark, data_dir), MEASURES, keep=keep)


def hash_split_lines(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Clean lines with the seeded hash split (test below 20% of the hash space)."""
    return split.weighted_split(clean_lines(spark, data_dir, keep), "row_id", SEED, TEST_FRACTION)


def exact_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with the exact 20% hold-out."""
    return split.exact_split(clean_lines(spark, data_dir), "row_id", SEED, TEST_FRACTION)


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 80/20 by the seeded md5 hash of row_id; stable under repartitioning."""
    return hash_split_lines(spark, data_dir).select("row_id", "split")


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(20%) test rows: the smallest hashes, ties by row_id."""
    return exact_split_lines(spark, data_dir).select("row_id", "split")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, quantity and discount packed into one vector beside the label."""
    return features.assemble(clean_lines(spark, data_dir), FEATURES, LABEL).select(
        "row_id", "features", "label"
    )


def _scaler_stats(spark: SparkSession, data_dir: str):
    train = hash_split_lines(spark, data_dir).where(F.col("split") == "train")
    return features.scaler_rows(features.fit_scaler(train, FEATURES), FEATURES)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-row mean and sample standard deviation of each feature."""
    return spark.createDataFrame(_scaler_stats(spark, data_dir), "feature string, mean double, stddev double")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of every clean line with training-row statistics."""
    stats = _scaler_stats(spark, data_dir)
    return features.standardize(hash_split_lines(spark, data_dir), FEATURES, stats, keep=["row_id", "split"])


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared folder; later steps read only the columns they use."""
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _encodings(lines: DataFrame) -> DataFrame:
    """Fitted encodings, written once (one row per category value)."""
    return _written(features.fit_target_encoding(lines, CATEGORY_COLUMNS, LABEL), "encodings")


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training profit per normalized ship mode, segment and region."""
    train = hash_split_lines(spark, data_dir, keep=CATEGORY_COLUMNS).where(F.col("split") == "train")
    return _encodings(train).select("column", "category", "encoding", F.col("rows").cast("bigint"))


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean line's categories replaced by their training-row encodings."""
    lines = _written(hash_split_lines(spark, data_dir, keep=CATEGORY_COLUMNS), "split_lines")
    enc = _encodings(lines.where(F.col("split") == "train"))
    out = features.apply_target_encoding(lines, enc, CATEGORY_COLUMNS, names=ENCODED_NAMES)
    return out.select("row_id", "split", "te_ship_mode", "te_segment", "te_region")


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: measures, order year, shipping days and encodings.

    Encodings are the mean profit of all rows of the table per category, so
    the table describes the whole history; models that train on them should
    refit the encodings on their own training rows.
    """
    lines = _written(clean_lines(spark, data_dir, keep=["order_date", "ship_date", *CATEGORY_COLUMNS]), "clean_lines")
    enc = _encodings(lines)
    out = features.apply_target_encoding(lines, enc, CATEGORY_COLUMNS, names=ENCODED_NAMES)
    return out.select(
        "row_id",
        F.col("sales").cast("double").alias("sales"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("discount").cast("double").alias("discount"),
        F.col("profit").cast("double").alias("profit"),
        cleaning.order_year().alias("order_year"),
        cleaning.shipping_days().alias("shipping_days"),
        "te_ship_mode",
        "te_segment",
        "te_region",
    )


def cleaned_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned modelling table, write it to the shared folder, read it back."""
    return _written(cleaned_table(spark, data_dir), "cleaned_table")


def linear_model(spark: SparkSession, data_dir: str) -> models.FittedModel:
    """The least-squares pipeline fitted on the hash split's training rows."""
    train = hash_split_lines(spark, data_dir).where(F.col("split") == "train")
    return models.fit_linear(train, FEATURES, LABEL)


def linear_fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS intercept and coefficients in original units, from training rows."""
    terms = models.linear_terms(linear_model(spark, data_dir), "original")
    return spark.createDataFrame(terms, "term string, coefficient double")


def standardized_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fit on standardized features, as the pipeline holds it."""
    terms = models.linear_terms(linear_model(spark, data_dir), "standardized")
    return spark.createDataFrame(terms, "term string, coefficient double")


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines with actual profit and the least-squares prediction."""
    test = hash_split_lines(spark, data_dir).where(F.col("split") == "test")
    pred = linear_model(spark, data_dir).predict(test, keep=["row_id", LABEL])
    return pred.select("row_id", F.col(LABEL).alias("actual"), "prediction")


def identity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """y = x end points on the actual-against-predicted chart."""
    return models.identity_lines(linear_predict(spark, data_dir))


def forest_with_split(
    spark: SparkSession, data_dir: str, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
    features: Sequence[str] = FEATURES, target: str = LABEL,
):
    """The forest fitted on the exact split's training rows, with the split lines.

    A choice of columns that cannot be trained on is rejected before any job runs.
    """
    raw = order_lines(spark, data_dir)
    check_roles(raw, features, target)
    lines = split.exact_split(cleaning.complete_lines(raw, [*features, target]), "row_id", SEED, TEST_FRACTION)
    train = lines.where(F.col("split") == "train")
    return models.fit_forest(train, features, target, num_trees=trees, max_depth=depth, seed=SEED), lines


def forest_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest and save it with its feature order to the shared folder."""
    model, lines = forest_with_split(spark, data_dir)
    path = new_run_dir(spark, "forest_model")
    model.save(spark, path)
    forest = model.pipeline.stages[-1]
    row = (
        "forest", model.label, list(model.features), forest.getNumTrees, model.params["max_depth"],
        model.params["seed"], int(forest.totalNumNodes), path,
    )
    return spark.createDataFrame(
        [row],
        "model string, label string, features array<string>, num_trees int, max_depth int, "
        "seed bigint, total_nodes bigint, saved_to string",
    )


def forest_actual_vs_predicted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (actual, predicted) pair per exact hold-out line, for the scatter plot."""
    model, lines = forest_with_split(spark, data_dir)
    pred = model.predict(lines.where(F.col("split") == "test"), keep=["row_id", LABEL])
    return pred.select("row_id", F.col(LABEL).alias("actual"), "prediction")


def forest_training_session(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES, target: str = LABEL,
    trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Held-out MSE, RMSE and R2 of a forest for the chosen columns on the exact split.

    The forest and the held-out rows with their predictions are kept in the shared folder.
    """
    model, lines = forest_with_split(spark, data_dir, trees, depth, features, target)
    folder = new_run_dir(spark, "forest_session")
    model.save(spark, f"{folder}/model")
    predicted = model.predict(lines.where(F.col("split") == "test"), keep=["row_id", target])
    predicted.withColumnRenamed(target, "actual").write.parquet(f"{folder}/predictions")
    return models.regression_metrics(spark.read.parquet(f"{folder}/predictions"))


def _scores(model: models.FittedModel | grid_forest.GridForest, test: DataFrame) -> dict[str, float | None]:
    """Held-out MSE, RMSE and R2 by name."""
    predicted = model.predict(test, keep=[model.label]).withColumnRenamed(model.label, "actual")
    return {row["Metric"]: row["Value"] for row in models.regression_metrics(predicted).collect()}


def forest_depth_sweep(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (4, 6, 8, 10, 12, 16, 20), trees: int = FOREST_TREES
) -> DataFrame:
    """Held-out R2 and fit time by depth limit, with the best depth marked.

    The training rows of the exact split are split once more, so its test rows
    take no part in the choice.
    """
    train = exact_split_lines(spark, data_dir).where(F.col("split") == "train").drop("split")
    lines = split.exact_split(train, "row_id", SEED, TEST_FRACTION)
    fitted, held_out = lines.where(F.col("split") == "train"), lines.where(F.col("split") == "test")
    sizes = fitted.count(), held_out.count()
    rows = []
    for depth in depths:
        start = time.monotonic()
        model = grid_forest.fit_grid_forest(fitted, FEATURES, LABEL, num_trees=trees, max_depth=depth, seed=SEED)
        seconds = time.monotonic() - start
        rows.append((depth, *sizes, _scores(model, held_out)["R2"], seconds))
    known = [row for row in rows if row[3] is not None]
    best = max(known, key=lambda row: (row[3], -row[0]))[0] if known else None
    return spark.createDataFrame(
        [(*row, row[0] == best) for row in rows],
        "max_depth int, fit_rows bigint, heldout_rows bigint, r2 double, fit_seconds double, chosen boolean",
    )


def full_depth_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and error of every tree of a forest without a depth limit, and of the forest as tree 0.

    The trees are kept in the shared folder, as a table of nodes.
    """
    return full_depth.forest_report(*full_depth.fit_full_depth(exact_split_lines(spark, data_dir), FEATURES, LABEL, FOREST_TREES, SEED))


def yearly_backtest(
    spark: SparkSession, data_dir: str, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH
) -> DataFrame:
    """Both models' error on each year after training on all years before it."""
    path = new_run_dir(spark, "lines_by_year")
    lines = clean_lines(spark, data_dir, keep=["order_date"]).withColumn("year", cleaning.order_year())
    # Written by year, so that each fit reads only the years it may know.
    lines.drop("order_date").repartition("year", F.pmod("row_id", F.lit(32))).write.partitionBy("year").parquet(path)
    lines = spark.read.schema(lines.drop("order_date").schema).parquet(path)
    sizes = sorted((row["year"], row["count"]) for row in lines.groupBy("year").count().collect())
    rows, known = [], 0
    for year, size in sizes:
        if known:
            train, test = lines.where(F.col("year") < year), lines.where(F.col("year") == year)
            linear = _scores(models.fit_linear(train, FEATURES, LABEL), test)
            forest = _scores(models.fit_forest(train, FEATURES, LABEL, num_trees=trees, max_depth=depth, seed=SEED), test)
            rows.append((year, known, size, linear["RMSE"], linear["R2"], forest["RMSE"], forest["R2"]))
        known += size
    return spark.createDataFrame(
        rows,
        "test_year int, train_rows bigint, test_rows bigint, linear_rmse double, linear_r2 double, "
        "forest_rmse double, forest_r2 double",
    )


def profit_prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profit prediction for every held-out line, with a range that holds for nine of ten.

    A quarter of the training rows measures the errors of a model fitted on the
    rest. The model and its ranges are kept in the shared folder.
    """
    lines = _written(hash_split_lines(spark, data_dir), "split_lines")
    train = split.weighted_split(lines.where(F.col("split") == "train"), "row_id", SEED + 1, 0.25)
    model = models.fit_forest(train.where(F.col("split") == "train"), FEATURES, LABEL, num_trees=FOREST_TREES, max_depth=FOREST_DEPTH, seed=SEED)
    unseen = model.predict(train.where(F.col("split") == "test"), keep=["sales", LABEL])
    error_ranges = ranges.fit_ranges(_written(unseen, "unseen_errors"), LABEL, "sales")
    folder = new_run_dir(spark, "model_with_ranges")
    model.save(spark, f"{folder}/model")
    error_ranges.save(spark, f"{folder}/ranges")
    predicted = model.predict(lines.where(F.col("split") == "test"), keep=["row_id", "sales", LABEL])
    return error_ranges.apply(predicted).select("row_id", LABEL, "prediction", "low", "high")


def forest_importance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances ranked from least to most important, with 3-decimal labels."""
    model, _ = forest_with_split(spark, data_dir)
    rows = spark.createDataFrame(models.feature_importance(model), "feature string, importance double")
    # One row per feature: ranking the few rows in one window is bounded.
    rank = F.row_number().over(Window.orderBy("importance", "feature"))
    return rows.select("feature", "importance", rank.cast("int").alias("rank"), format_fixed("importance", 3).alias("label"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares and the forest on one exact hold-out: MSE, RMSE, R2 each."""
    forest, lines = forest_with_split(spark, data_dir)
    linear = models.fit_linear(lines.where(F.col("split") == "train"), FEATURES, LABEL)
    test = lines.where(F.col("split") == "test")
    out = None
    for name, model in (("linear", linear), ("forest", forest)):
        predicted = model.predict(test, keep=[LABEL]).withColumnRenamed(LABEL, "actual")
        rows = models.regression_metrics(predicted).select(F.lit(name).alias("model"), "Metric", "Value")
        out = rows if out is None else out.unionByName(rows)
    return out


def profit_regression_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch profit job end to end; returns the held-out metrics table.

    Reads order lines with their declared schema, writes the summary table, the
    correlation matrix and the held-out predictions to the shared folder, drops the columns the model
    does not use, fits assemble-standardize-regress as one pipeline on the
    hash split's training rows and evaluates on its test rows.
    """
    from profitlens.operators import profile
    from profitlens.plans.profiling import CORR_COLUMNS

    raw = order_lines(spark, data_dir)
    unused = [c for c in raw.columns if c not in ("row_id", *MEASURES)]
    # One de-duplicated pass feeds the report and the model; several actions read it.
    measures = _written(cleaning.measures_of_lines(raw.drop(*unused), MEASURES), "measures")
    report_dir = new_run_dir(spark, "profit_report")
    profile.summary_table(measures, MEASURES, 0.001).write.parquet(f"{report_dir}/summary")
    profile.corr_matrix(measures, CORR_COLUMNS).write.parquet(f"{report_dir}/correlation")

    complete = measures.where(" AND ".join(f"{m} IS NOT NULL" for m in MEASURES))
    hashed = split.weighted_split(complete, "row_id", SEED, TEST_FRACTION)
    model = models.fit_linear(hashed.where(F.col("split") == "train"), FEATURES, LABEL)
    pred = model.predict(hashed.where(F.col("split") == "test"), keep=["row_id", LABEL])
    pred.withColumnRenamed(LABEL, "actual").write.parquet(f"{report_dir}/predictions")
    models.regression_metrics(spark.read.parquet(f"{report_dir}/predictions")).write.parquet(f"{report_dir}/metrics")
    return spark.read.parquet(f"{report_dir}/metrics")
