"""Delay models trained and applied with Spark ML.

Features are the schedule of a flight: carrier, origin, dest, the route, day of
week, month and departure hour, one-hot encoded (unseen values get their own
slot). Training uses a deterministic hash split of the flights so held-out
accuracy can be measured; every flight is scored. The regularization strength is
chosen on a validation part of the training rows, since schedule features carry
little signal next to the long tail of delays and an unregularized fit over
thousands of routes overfits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.aggregate import keep_rows

CATEGORICAL = ("carrier", "origin", "dest", "route", "dow", "month_s", "hour")
LATE_MINUTES = 15.0


def model_rows(flights: DataFrame, id_cols=("file_name", "line_no"), holdout: float = 0.2) -> DataFrame:
    """Flights with all features present, string features and a train/held-out flag."""
    needed = ["carrier", "origin", "dest", "day_of_week", "month", "dep_time"]
    rows = keep_rows(flights, ~F.exists(F.array(*[F.col(c).isNull() for c in needed]), lambda missing: missing))
    bucket = F.abs(F.xxhash64(*id_cols)) % 1000
    return rows.select(
        *id_cols, "carrier", "origin", "dest", "arr_delay",
        F.concat_ws("_", "origin", "dest").alias("route"),
        F.col("day_of_week").cast("string").alias("dow"),
        F.col("month").cast("string").alias("month_s"),
        (F.col("dep_time") / 100).cast("int").cast("string").alias("hour"),
        (bucket >= int(holdout * 1000)).alias("is_training"))


def _features() -> list:
    # One indexer over all columns: a single pass over the data finds every vocabulary.
    idx = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL],
                         handleInvalid="keep")]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL], outputCol="features")
    return [*idx, enc, asm]


def _tuned(estimator, grid, evaluator) -> TrainValidationSplit:
    return TrainValidationSplit(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                                trainRatio=0.8, parallelism=2, seed=7)


def _fit(train: DataFrame, tuned: TrainValidationSplit, label: str) -> PipelineModel:
    """Encode the schedules, then fit. Tuning caches the rows it gets, so these have two columns only."""
    encoder = Pipeline(stages=_features()).fit(train)
    return PipelineModel([*encoder.stages, tuned.fit(encoder.transform(train).select("features", label))])


def _training_rows(rows: DataFrame) -> DataFrame:
    train = rows.where(F.col("is_training") & F.col("arr_delay").isNotNull())
    if train.isEmpty():
        raise ValueError("no flight with an arrival delay to learn from")
    return train


def arrival_delay_model(rows: DataFrame, regs=(1.0, 10.0, 100.0, 1000.0)):
    """Fit a ridge regression of arrival delay on the schedule features."""
    train = _training_rows(rows)
    lr = LinearRegression(featuresCol="features", labelCol="arr_delay", elasticNetParam=0.0,
                          solver="l-bfgs", maxIter=30)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    tuned = _tuned(lr, grid, RegressionEvaluator(labelCol="arr_delay", metricName="rmse"))
    return _fit(train, tuned, "arr_delay")


def late_arrival_model(rows: DataFrame, regs=(0.01, 0.1, 1.0)):
    """Fit a logistic regression of ``arr_delay >= 15`` on the schedule features."""
    train = _training_rows(rows).withColumn("late", (F.col("arr_delay") >= LATE_MINUTES).cast("double"))
    clf = LogisticRegression(featuresCol="features", labelCol="late", maxIter=30)
    grid = ParamGridBuilder().addGrid(clf.regParam, list(regs)).build()
    tuned = _tuned(clf, grid, BinaryClassificationEvaluator(labelCol="late"))
    return _fit(train, tuned, "late")


def score_delay(model, rows: DataFrame, id_cols=("file_name", "line_no")) -> DataFrame:
    return model.transform(rows).select(
        *id_cols, "carrier", "origin", "dest", "arr_delay", "is_training",
        F.col("prediction").alias("predicted_delay"))


def score_late(model, rows: DataFrame, id_cols=("file_name", "line_no")) -> DataFrame:
    return model.transform(rows).select(
        *id_cols, "carrier", "origin", "dest", "arr_delay", "is_training",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"))
