"""Named queries over the model table: features, correlations, split, training and tuning.

Queries that fit models persist the training rows first and release them when done. Fitted
models and scored test rows are saved in the new folder ``out``; without one they go under the
job's folder in the cluster's checkpoint location (:func:`cinerate.session.work_dir`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinerate.operators import evaluate, history, model, quality, stats
from cinerate.operators.calibrate import calibration_error, fit_calibration
from cinerate.operators.cleaning import clean_ratings
from cinerate.operators.features import add_high_rating, build_features, build_row_features, drop_features, genre_flag_columns
from cinerate.operators.logistic import Quality, Task, fit_together, judge_together
from cinerate.operators.model import add_split, model_rows, persist
from cinerate.operators.joins import join_star
from cinerate.plans.inputs import features, features_with_split, joined, sources
from cinerate.schemas import DERIVED_COLUMNS, JOINED_COLUMNS, LABEL, MODEL_INPUTS
from cinerate.session import work_dir

CORRELATED = MODEL_INPUTS + [LABEL]


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The model table: every clean joined rating with the label and nine predictors."""
    return features(spark, root)


def strip_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """The model table without its nine derived columns (equals the joined table)."""
    return drop_features(features(spark, root)).select(*JOINED_COLUMNS)


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the derived columns."""
    return stats.describe_columns(features(spark, root), DERIVED_COLUMNS)


def impute_release_years(spark: SparkSession, root: str) -> DataFrame:
    """Missing release years filled with the median year of all feature rows."""
    f = features(spark, root).select("user_id", "movie_id", "release_year")
    filled = quality.impute(f, ["release_year"], "median", flag="imputed")
    return filled.select("user_id", "movie_id", "release_year",
                         (F.lit(2000.0) - F.col("release_year")).alias("movie_age"), "imputed")


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among the ten model inputs and the label, over rating rows."""
    return stats.correlation_matrix(features(spark, root), CORRELATED)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The ten model inputs ranked by absolute correlation with the star rating."""
    return stats.target_correlations(features(spark, root), MODEL_INPUTS, "rating")


def redundant_feature_pairs(spark: SparkSession, root: str, cutoff: float = 0.8) -> DataFrame:
    """Pairs of model columns with |r| above ``cutoff``, strongest first."""
    return stats.redundant_pairs(features(spark, root), CORRELATED, cutoff)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The key-derived split of every feature row: bucket, side and fold."""
    return add_split(features(spark, root)).select("user_id", "movie_id", "bucket", "split", "fold")


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    f = features_with_split(spark, root)
    return f.filter(F.col("split") == "train"), f.filter(F.col("split") == "test")


MODEL_COLUMNS = ["user_id", "movie_id", *MODEL_INPUTS, LABEL, "bucket", "split", "fold"]


def _model_table(spark: SparkSession, root: str) -> DataFrame:
    """Complete feature rows of both sides, persisted: fitting iterates over the training rows
    and scoring reads the test rows, so the model table is derived once. Only the narrow
    projection the model reads is kept (keys, inputs, label, split), not the text columns."""
    return persist(model_rows(features_with_split(spark, root)).select(*MODEL_COLUMNS))


def _stored_model_table(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The rows of :func:`_model_table` in a file under the job's folder, for results that are read after fitting."""
    path = f"{work_dir(spark, job)}/model_table"
    model_rows(features_with_split(spark, root)).select(*MODEL_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def _split(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    return table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")


def scaled_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The ten inputs of every complete feature row divided by their training-set standard
    deviation (not centred; a constant input becomes 0).

    The deviations must be known before any row is scaled, so the rows are stored in between."""
    f = _stored_model_table(spark, root, "scaled_model_inputs")
    assembled = model.assemble_features(f)
    train = assembled.filter(F.col("split") == "train")
    scaled = model.scale_features(assembled, fit_on=train)
    return model.vector_columns(scaled, "features", MODEL_INPUTS, ["user_id", "movie_id"])


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Every test row predicted as the most frequent training label."""
    train, test = _sides(spark, root)
    return model.majority_baseline(train, test).select("user_id", "movie_id", LABEL, "prediction")


def _quality_row(scored: DataFrame, n_train: int, label: str = LABEL,
                 score_col: str = "prob_positive") -> DataFrame:
    """One row: fitted and scored row counts, accuracy, weighted metrics and AUC-PR.

    The scored rows are persisted while the confusion aggregate and the AUC-PR pass read them,
    and the single result row is built from those two small results.
    """
    scored = persist(scored.select(label, score_col, "prediction"))
    try:
        area = evaluate.auc_pr(scored, label, score_col)
        cells = evaluate.confusion_matrix(scored, label, "prediction").first()
    finally:
        scored.unpersist()
    return _measures(scored.sparkSession, cells, area, n_train)


def _measures(spark: SparkSession, cells: Row | Quality, area: float | None, n_train: int) -> DataFrame:
    metrics = evaluate.weighted_columns(*(F.lit(int(n)) for n in (cells.tn, cells.fp, cells.fn, cells.tp)))
    return spark.range(1).select(
        F.lit(int(n_train)).cast("long").alias("n_train"),
        F.lit(int(cells.tn + cells.fp + cells.fn + cells.tp)).cast("long").alias("n_test"),
        *[metrics[c].alias(c) for c in ("accuracy", "weighted_precision", "weighted_recall",
                                         "weighted_f1")],
        F.lit(area).cast("double").alias("auc_pr"))


def fit_and_evaluate(train: DataFrame, test: DataFrame, save_to: str | None = None,
                     **params) -> tuple[DataFrame, DataFrame]:
    """Fit the classifier on ``train`` and return ``(quality_row, scored_test)``.

    Rows with a NULL input are left out of both sides. With ``save_to`` the fitted pipeline is
    saved to ``{save_to}/model`` and the scored test rows are written to ``{save_to}/scored``.
    Callers persist ``train`` when it is expensive to derive.
    """
    fit_rows = model_rows(train)
    n_train = fit_rows.count()
    fitted = model.fit_classifier(fit_rows, **params)
    scored = model.score(fitted, test)
    if save_to:
        fitted.save(f"{save_to}/model")
        (scored.select("user_id", "movie_id", LABEL, "prob_positive", "prediction")
         .write.parquet(f"{save_to}/scored"))
    return _quality_row(scored, n_train), scored


def train_high_rating_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the unpenalised classifier on training rows and report its test quality."""
    table = _model_table(spark, root)
    try:
        row, _ = fit_and_evaluate(*_split(table), save_to=out or work_dir(spark, "train_high_rating_classifier"))
        return row
    finally:
        table.unpersist()


def score_test_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every complete test row with the fitted probability and a 0.5 prediction.

    The model table is derived once, for fitting and for scoring."""
    train, test = _split(_stored_model_table(spark, root, "score_test_ratings"))
    fit_rows = persist(train)
    try:
        fitted = model.fit_classifier(fit_rows)
    finally:
        fit_rows.unpersist()
    return model.score(fitted, test).select("user_id", "movie_id", LABEL, "prob_positive",
                                            "prediction")


def tune_high_rating_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mean three-fold AUC-PR of each grid point; the best is marked, refitted and saved to ``{out}/model``."""
    train, _ = _sides(spark, root)
    fit_rows = persist(model_rows(train).select(*MODEL_COLUMNS))
    try:
        best, grid = model.tune_classifier(fit_rows)
    finally:
        fit_rows.unpersist()
    best.save(f"{out or work_dir(spark, 'tune_high_rating_classifier')}/model")
    return spark.createDataFrame(
        grid, "reg_param double, elastic_net_param double, mean_auc_pr double, is_best boolean")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs ranked by absolute fitted coefficient per standard deviation."""
    train, _ = _sides(spark, root)
    fit_rows = persist(model_rows(train).select(*MODEL_COLUMNS))
    try:
        return model.feature_importance(fit_rows)
    finally:
        fit_rows.unpersist()


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Baseline, untuned and tuned classifiers side by side with both metric families.

    The model table is persisted while the models are fitted and scored; each model's metrics
    come from one confusion aggregate over the test rows.
    """
    table = _model_table(spark, root)
    all_train, _ = _split(add_split(add_high_rating(clean_ratings(*sources(spark, root)))))
    try:
        fit_rows, test = _split(table)
        untuned = model.fit_classifier(fit_rows)
        tuned, _ = model.tune_classifier(fit_rows)
        parts = {
            # The majority label is taken over all training rows, as in majority_baseline.
            "baseline": model.majority_baseline(all_train, test),
            "untuned": model.score(untuned, test),
            "tuned": model.score(tuned, test),
        }
        result = evaluate.compare_models(parts, LABEL, "prediction")
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        table.unpersist()


def leak_free_features(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows whose user and movie statistics come from training rows only."""
    j = add_split(joined(spark, root))
    train_j = j.filter(F.col("split") == "train")
    f = build_features(j.select(*JOINED_COLUMNS, "bucket", "split", "fold"), stats_from=train_j)
    return f.filter(F.col("split") == "train"), f.filter(F.col("split") == "test")


def leak_free_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit and test with user and movie statistics computed from training rows only."""
    train, test = leak_free_features(spark, root)
    table = persist(model_rows(train.unionByName(test)).select(*MODEL_COLUMNS))
    try:
        row, _ = fit_and_evaluate(*_split(table))
        return row
    finally:
        table.unpersist()


def leak_free_cross_validation(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Per fold: fit on the other training folds and report validation AUC-PR and accuracy.

    The user and movie statistics come from a ``GroupStatistics`` stage fitted on the fold's
    fitting rows only and applied to both sides. The training rows are persisted across the
    folds, and each fold's fitting rows are persisted while the optimiser iterates.
    """
    base = add_split(joined(spark, root)).filter(F.col("split") == "train")
    row_inputs = [c for c in MODEL_INPUTS if c not in model.STAT_COLUMNS]
    train_j = persist(build_row_features(base).select(
        "user_id", "movie_id", "rating", "fold", *row_inputs, LABEL))
    rows = []
    try:
        for k in range(folds):
            stats = model.GroupStatistics().fit(train_j.filter(F.col("fold") != k))
            fit_rows = persist(model_rows(stats.transform(train_j.filter(F.col("fold") != k))))
            try:
                n_fit = fit_rows.count()
                fitted = model.fit_classifier(fit_rows)
                scored = persist(model.score(fitted, stats.transform(
                    train_j.filter(F.col("fold") == k))))
                n_valid = scored.count()
                area = evaluate.auc_pr(scored, LABEL, "prob_positive") if n_valid else None
                acc = scored.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]
                scored.unpersist()
            finally:
                fit_rows.unpersist()
                stats.release()
            rows.append((k, n_fit, n_valid, area, acc))
    finally:
        train_j.unpersist()
    return spark.createDataFrame(rows, "fold int, n_fit bigint, n_valid bigint, auc_pr double, "
                                       "accuracy double")


def tree_ensemble_classifier(spark: SparkSession, root: str, num_trees: int = 50,
                             max_depth: int = 8) -> DataFrame:
    """A random forest on the same inputs, with the logistic model's test quality beside it."""
    table = _model_table(spark, root)
    try:
        fit_rows, test = _split(table)
        n_train = fit_rows.count()
        forest = model.random_forest(num_trees=num_trees, max_depth=max_depth).fit(fit_rows)
        out = _quality_row(model.score(forest, test), n_train).select(
            F.lit("random_forest").alias("model"), "*")
        logistic = model.fit_classifier(fit_rows)
        return out.unionByName(_quality_row(model.score(logistic, test), n_train).select(
            F.lit("logistic_regression").alias("model"), "*"))
    finally:
        table.unpersist()


METRICS = ["n_test", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "auc_pr"]


def choose_fitted_threshold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tune the classifier, pick its probability threshold from a sweep, and report test metrics.

    A new folder ``out`` receives the tuned model, the chosen threshold, the metrics at every
    threshold, and the test rows with probability and final prediction.
    """
    table = _model_table(spark, root)
    try:
        fit_rows, test = _split(table)
        best, _ = model.tune_classifier(fit_rows)
        scored = persist(model.score(best, test).select("user_id", "movie_id", LABEL, "prob_positive"))
        sweep = evaluate.threshold_sweep(scored, label=LABEL, score="prob_positive")
        chosen = F.lit(evaluate.best_threshold(sweep).first()["threshold"]).alias("threshold")
        final = evaluate.apply_threshold(scored, chosen, "prob_positive")
        row = _quality_row(final, fit_rows.count()).select(chosen, *METRICS)
        out = out or work_dir(spark, "choose_fitted_threshold")
        best.save(f"{out}/model")
        row.write.parquet(f"{out}/threshold")
        sweep.write.parquet(f"{out}/sweep")
        final.write.parquet(f"{out}/scored")
        scored.unpersist()
        return row
    finally:
        table.unpersist()


STRONG_INPUTS = ["age", "user_avg_rating", "movie_avg_rating", "user_rating_count", "num_genres"]
AGE_CODES = [1, 18, 35, 45, 50, 56]  # beside 25, the most common, which sets no flag


def compare_feature_sets(spark: SparkSession, root: str) -> DataFrame:
    """Test quality of the classifier on five choices of inputs, all fitted on the same rows.

    All ten inputs; the strong ones alone; age as categories; genres added; and the product of
    the user's and the movie's mean rating added.
    """
    ages = {f"age_{code}": (F.col("age") == code).cast("int") for code in AGE_CODES}
    ages["age_other"] = (~F.col("age").isin(25, *AGE_CODES)).cast("int")
    genres = genre_flag_columns()
    both = {"mean_product": F.col("user_avg_rating") * F.col("movie_avg_rating")}
    sets = {
        "all": MODEL_INPUTS,
        "strong": STRONG_INPUTS,
        "age_categories": [c for c in MODEL_INPUTS if c != "age"] + list(ages),
        "genres": MODEL_INPUTS + list(genres),
        "interaction": MODEL_INPUTS + list(both),
    }
    rows = model_rows(features_with_split(spark, root)).withColumns({**ages, **genres, **both})
    table = persist(rows.select(*MODEL_COLUMNS, *ages, *genres, *both))
    try:
        fit_rows, test = _split(table)
        fitted = fit_together(fit_rows, [Task(inputs) for inputs in sets.values()], LABEL)
        found = [_measures(spark, quality, quality.area, 0).select(F.lit(name).alias("feature_set"), *METRICS)
                 for name, quality in zip(sets, judge_together(test, fitted, LABEL))]
        return reduce(DataFrame.unionByName, found)
    finally:
        table.unpersist()


def calibrate_high_rating_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Calibration and test rows with the classifier's probability before and after calibration.

    The classifier learns from two folds of the training rows, its calibration from the third. A new
    folder ``out`` receives both models, all rows, and the calibration error on test rows before and after.
    """
    out = out or work_dir(spark, "calibrate_high_rating_classifier")
    table = _model_table(spark, root)
    try:
        train, test = _split(table)
        fitted = model.fit_classifier(train.where("fold <> 0"))
        held_back = train.where("fold = 0").withColumn("side", F.lit("calibration"))
        scored = persist(model.score(fitted, held_back.unionByName(test.withColumn("side", F.lit("test"))))
                         .select("user_id", "movie_id", "side", LABEL, "prob_positive"))
        calibration = fit_calibration(scored.where("side = 'calibration'"))
        calibration.transform(scored).write.parquet(f"{out}/scored")
        scored.unpersist()
        fitted.save(f"{out}/model")
        calibration.save(f"{out}/calibration")
    finally:
        table.unpersist()
    rows = spark.read.parquet(f"{out}/scored")
    before, after = (calibration_error(rows.where("side = 'test'"), c).withColumn("probability", F.lit(c)) for c in ("prob_positive", "prob_calibrated"))
    before.unionByName(after).write.parquet(f"{out}/calibration_error")
    return rows


#: What is known of a rating's user and movie at its time, and of themselves.
KNOWN_BEFORE = ["age", "occupation", "gender_encoded", "num_genres", "release_year", "movie_age",
                "user_n_before", "user_avg_before", "movie_n_before", "movie_avg_before"]


def backtest_high_rating_classifier(spark: SparkSession, root: str, years: range = range(2020, 2025), out: str | None = None) -> DataFrame:
    """Test quality on each year's ratings of a classifier fitted on all ratings before that year.

    Only what was known at a rating's time is an input. A user or movie without earlier ratings gets the
    mean of the fitting rows. A new folder ``out`` receives each year's scored test rows.
    """
    out = out or work_dir(spark, "backtest_high_rating_classifier")
    ratings, users, movies = sources(spark, root)
    known = history.features_as_of(history.timed_ratings(ratings, users, movies))
    rows = build_row_features(quality.fill_unknown(join_star(known, users, movies)))
    year = F.year(F.date_from_unix_date(F.expr("ts div 86400").cast("int")))
    table = persist(rows.select("user_id", "movie_id", "ts", "rating", year.alias("year"), LABEL, *KNOWN_BEFORE))
    result = []
    try:
        for test_year in years:
            earlier = table.where(F.col("year") < test_year)
            mean = earlier.agg(F.avg("rating")).first()[0]
            if mean is None:
                continue
            fit_rows, test = (model_rows(part.fillna(mean, ["user_avg_before", "movie_avg_before"]), KNOWN_BEFORE)
                              for part in (earlier, table.where(F.col("year") == test_year)))
            n_train = fit_rows.count()
            if n_train and not test.isEmpty():
                path = f"{out}/scored/test_year={test_year}"
                model.score(model.fit_classifier(fit_rows, KNOWN_BEFORE), test, KNOWN_BEFORE).select(
                    "user_id", "movie_id", "ts", LABEL, "prob_positive", "prediction").write.parquet(path)
                result.append((test_year, *_quality_row(spark.read.parquet(path), n_train).first()))
    finally:
        table.unpersist()
    return spark.createDataFrame(result, "test_year int, n_train bigint, n_test bigint, accuracy double, weighted_precision double, "
                                         "weighted_recall double, weighted_f1 double, auc_pr double")
