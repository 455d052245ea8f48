"""Training, tuning and scoring of the high-rating classifier with MLlib.

The model is an MLlib ``Pipeline``: a ``VectorAssembler`` of the ten inputs, a
``StandardScaler`` that divides by the fitting rows' sample standard deviation without centring
(a constant input becomes 0), and binary logistic regression with an intercept. Gradients are
summed by distributed tree aggregation; only the coefficient vector lives on the driver.

Rows with a NULL input are neither fitted nor scored (:func:`model_rows`). Training rows are
persisted before fitting, because the optimiser passes over them once per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.columns import split_bucket
from cinerate.operators.joins import join_spread
from cinerate.operators.logistic import Task, fit_together, judge_together
from cinerate.schemas import LABEL, MODEL_INPUTS

TRAIN_BUCKETS = 80
STAT_COLUMNS = ["user_avg_rating", "user_rating_count", "movie_avg_rating", "movie_popularity"]
N_FOLDS = 3


def add_split(df: DataFrame, train_buckets: int = TRAIN_BUCKETS, folds: int = N_FOLDS) -> DataFrame:
    """Add ``bucket``, ``split`` ('train'/'test') and ``fold`` (training rows only) from the key.

    The side depends on the key alone, so it is the same on every run, layout and engine.
    """
    b = split_bucket("user_id", "movie_id")
    return df.withColumn("bucket", b).withColumns({
        "split": F.when(F.col("bucket") < train_buckets, "train").otherwise("test"),
        "fold": F.when(F.col("bucket") < train_buckets,
                       (F.col("bucket") % F.lit(folds)).cast("int")).cast("int"),
    })


def split_train_test(df: DataFrame, train: float = 0.8, seed: int = 42,
                     keys: bool = True) -> tuple[DataFrame, DataFrame]:
    """Training and test rows. ``keys=True`` uses the key bucket; otherwise ``randomSplit``."""
    if not keys:
        tr, te = df.randomSplit([train, 1.0 - train], seed=seed)
        return tr, te
    with_split = add_split(df, int(round(train * 100)))
    return (with_split.filter(F.col("split") == "train"),
            with_split.filter(F.col("split") == "test"))


def model_rows(df: DataFrame, cols: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Rows usable by the model: no NULL among the inputs."""
    return df.dropna(subset=list(cols))


def assemble_features(df: DataFrame, cols: Sequence[str] = MODEL_INPUTS, out: str = "raw_features",
                      handle_invalid: str = "error") -> DataFrame:
    """The input vector in the order of ``cols``; codes enter as plain numbers."""
    return VectorAssembler(inputCols=list(cols), outputCol=out,
                           handleInvalid=handle_invalid).transform(df)


def _scaler(inp: str = "raw_features", out: str = "features") -> StandardScaler:
    return StandardScaler(inputCol=inp, outputCol=out, withStd=True, withMean=False)


def scale_features(df: DataFrame, fit_on: DataFrame | None = None, inp: str = "raw_features",
                   out: str = "features") -> DataFrame:
    """Divide by the sample standard deviation of ``fit_on`` (default ``df``), not centred."""
    model = _scaler(inp, out).fit(fit_on if fit_on is not None else df)
    return model.transform(df)


def vector_columns(df: DataFrame, vec: str, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Flatten vector ``vec`` into one double column per name."""
    arr = vector_to_array(F.col(vec))
    return df.select(*keep, *[arr[i].alias(n) for i, n in enumerate(names)])


def classifier(cols: Sequence[str] = MODEL_INPUTS, max_iter: int = 100, reg_param: float = 0.0,
               elastic_net_param: float = 0.0, label: str = LABEL) -> Pipeline:
    """Assembler, scaler and logistic regression with an intercept.

    ``standardization`` is off inside the regression because the scaler already put every
    input on a unit-variance scale; the penalty then applies to the scaled coefficients.
    """
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=elastic_net_param, tol=1e-6,
                            fitIntercept=True, standardization=False, family="binomial")
    return Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="raw_features"),
                            _scaler(), lr])


def fit_classifier(train: DataFrame, cols: Sequence[str] = MODEL_INPUTS, max_iter: int = 100,
                   reg_param: float = 0.0, elastic_net_param: float = 0.0,
                   label: str = LABEL) -> PipelineModel:
    """Fit :func:`classifier` on ``train`` (rows with NULL inputs are skipped)."""
    return classifier(cols, max_iter, reg_param, elastic_net_param, label).fit(model_rows(train, cols))


def score(model: PipelineModel, df: DataFrame, cols: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Model output plus ``prob_positive``, the probability of the positive class.

    ``prediction`` is MLlib's: 1.0 when the probability exceeds 0.5.
    """
    out = model.transform(model_rows(df, cols))
    return out.withColumn("prob_positive", vector_to_array("probability")[1])


def majority_label(train: DataFrame, label: str = LABEL):
    """The most frequent training label as a scalar-subquery column (a tie gives 0)."""
    return train.agg(F.when(F.sum(F.col(label)) * 2 > F.count(F.lit(1)), 1.0)
                     .otherwise(0.0).alias("m")).scalar()


def majority_baseline(train: DataFrame, test: DataFrame, label: str = LABEL) -> DataFrame:
    """Every test row predicted as the majority training label (a double)."""
    return test.withColumn("prediction", majority_label(train, label))


def persist(df: DataFrame) -> DataFrame:
    """Keep rows that are read repeatedly; spilled partitions survive on disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def distinct_grid(reg=(0.0, 0.01, 0.1), l1=(0.0, 0.5, 1.0)) -> list[tuple[float, float]]:
    """Grid points that give distinct models: with no penalty the mixing weight is irrelevant,
    so only one ``reg_param == 0`` point is fitted."""
    points = []
    for r in reg:
        for e in l1:
            point = (float(r), 0.0 if r == 0 else float(e))
            if point not in points:
                points.append(point)
    return points


def tune_classifier(train: DataFrame, reg=(0.0, 0.01, 0.1), l1=(0.0, 0.5, 1.0),
                    folds: int = N_FOLDS, fold_col: str = "fold",
                    cols: Sequence[str] = MODEL_INPUTS, max_iter: int = 100,
                    label: str = LABEL):
    """Grid search by cross-validated AUC-PR, then a refit of the best point on all rows.

    Folds come from ``fold_col`` (the key-derived fold), so they do not change with
    partitioning. Inputs are scaled anew for each fold. All distinct grid points of all folds are
    fitted in the same passes over ``train``, which callers persist. Returns ``(best_model, grid)``
    where ``grid`` is a list of ``(reg_param, elastic_net_param, mean_auc_pr, is_best)``
    covering every requested point; equivalent unpenalised points share one fit.
    """
    train = model_rows(train, cols)
    points = distinct_grid(reg, l1)
    tasks = [Task(cols, k, r, e) for r, e in points for k in range(folds)]
    areas = [q.area for q in judge_together(train, fit_together(train, tasks, label, fold_col, max_iter), label, fold_col)]
    metric = {point: sum(areas[i * folds:(i + 1) * folds]) / folds for i, point in enumerate(points)}
    rows = []
    for r in reg:
        for e in l1:
            m = metric[(float(r), 0.0 if r == 0 else float(e))]
            rows.append((float(r), float(e), float(m)))
    best = max(rows, key=lambda t: (round(t[2], 12), -t[0], -t[1]))
    grid = [(r, e, m, (r, e) == best[:2]) for r, e, m in rows]
    return fit_classifier(train, cols, max_iter, best[0], best[1], label), grid


def coefficients(model: PipelineModel, cols: Sequence[str] = MODEL_INPUTS) -> list[tuple]:
    """``(feature, coefficient, abs_coeff, rank)`` of a fitted pipeline, by |coefficient|."""
    coef = list(model.stages[-1].coefficients.toArray())
    rows = sorted(zip(cols, coef), key=lambda t: (-abs(t[1]), t[0]))
    return [(f, float(c), abs(float(c)), i + 1) for i, (f, c) in enumerate(rows)]


def feature_importance(train: DataFrame, cols: Sequence[str] = MODEL_INPUTS,
                       model: PipelineModel | None = None) -> DataFrame:
    """Inputs ranked by absolute coefficient, in log-odds per standard deviation, with sign.

    Fits :func:`classifier` on ``train`` unless a fitted ``model`` is given. The inputs are
    scaled by their standard deviation before fitting, so coefficients are comparable. Two
    inputs that are exact linear functions of each other share their weight arbitrarily.
    """
    fitted = model if model is not None else fit_classifier(train, cols)
    return train.sparkSession.createDataFrame(
        coefficients(fitted, cols), "feature string, coefficient double, abs_coeff double, rank int")


class GroupStatistics(Estimator):
    """Pipeline stage that learns user and movie rating statistics from its fitting rows.

    ``fit`` aggregates mean rating and row count per user and per movie over the rows it is
    given; the model attaches them to any rows, giving unseen users and movies the fitting
    rows' overall mean and a count of 0. Inside cross-validation this refits the statistics in
    every fold, so validation ratings never feed their own features.

    The fitted model keeps its two per-key tables persisted (they are as large as the user and
    movie tables, not the rating rows) because the scaler and every optimiser pass read them;
    call :meth:`GroupStatisticsModel.release` when done with the model.
    """

    def _fit(self, dataset: DataFrame) -> "GroupStatisticsModel":
        users = persist(dataset.groupBy("user_id").agg(
            F.avg("rating").alias("user_avg_rating"),
            F.count(F.lit(1)).cast("long").alias("user_rating_count")))
        movies = persist(dataset.groupBy("movie_id").agg(
            F.avg("rating").alias("movie_avg_rating"),
            F.count(F.lit(1)).cast("long").alias("movie_popularity")))
        mean = dataset.agg(F.avg("rating")).first()[0]
        return GroupStatisticsModel(users, movies, mean)


class GroupStatisticsModel(Model):
    def __init__(self, users: DataFrame, movies: DataFrame, mean: float | None):
        super().__init__()
        self.users, self.movies, self.mean = users, movies, mean

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base = dataset.drop(*[c for c in STAT_COLUMNS if c in dataset.columns])
        mean = F.lit(self.mean).cast("double")
        zero = F.lit(0).cast("long")
        out = (join_spread(base.join(self.users, "user_id", "left"), self.movies, "movie_id", "left")
               .withColumns({"user_avg_rating": F.coalesce("user_avg_rating", mean),
                             "user_rating_count": F.coalesce("user_rating_count", zero),
                             "movie_avg_rating": F.coalesce("movie_avg_rating", mean),
                             "movie_popularity": F.coalesce("movie_popularity", zero)}))
        return out.select(*base.columns, *STAT_COLUMNS)

    def release(self) -> None:
        self.users.unpersist()
        self.movies.unpersist()


def leak_free_classifier(cols: Sequence[str] = MODEL_INPUTS, max_iter: int = 100,
                         reg_param: float = 0.0, elastic_net_param: float = 0.0,
                         label: str = LABEL) -> Pipeline:
    """:func:`classifier` preceded by a :class:`GroupStatistics` stage.

    Fitted on joined rows (without their user and movie statistics), it learns the statistics
    from those rows only, so the same pipeline can be cross-validated without leaking
    validation ratings into features. Rows with a NULL input are skipped when assembling, so
    they are neither fitted nor scored, but they still count towards the statistics.
    """
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=elastic_net_param, tol=1e-6,
                            fitIntercept=True, standardization=False, family="binomial")
    return Pipeline(stages=[GroupStatistics(),
                            VectorAssembler(inputCols=list(cols), outputCol="raw_features",
                                            handleInvalid="skip"),
                            _scaler(), lr])


def random_forest(cols: Sequence[str] = MODEL_INPUTS, num_trees: int = 50, max_depth: int = 8,
                  seed: int = 42, label: str = LABEL) -> Pipeline:
    """A random forest on the same inputs; trees need no scaling."""
    rf = RandomForestClassifier(featuresCol="raw_features", labelCol=label, numTrees=num_trees,
                                maxDepth=max_depth, seed=seed, subsamplingRate=1.0)
    return Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="raw_features"), rf])
