"""Predict, before departure, the probability that a run ends late.

Uses logistic regression on the number of scheduled stops and the train's delay history. History features
use leave-one-out encoding, excluding each training run's own outcome to prevent target leakage.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, log

from railclock.functions.delays import LATE_THRESHOLD_MINUTES
from railclock.schemas import RUN_KEY

# Smooth each train's history with this many pseudo-observations of the network mean.
_PRIOR_RUNS = 4


def build_examples(arrivals: DataFrame) -> DataFrame:
    """Build one example per run with a known final delay from ``label_arrivals`` output."""
    return arrivals.filter(
        "stop_number = final_stop_number AND delay_minutes IS NOT NULL"
    ).selectExpr(
        *RUN_KEY,
        "n_stops",
        "is_test",
        f"double(delay_minutes > {LATE_THRESHOLD_MINUTES}) AS label",
        # Distance from the threshold is more informative than the binary label, but outliers are not, so clip them.
        f"least(greatest(delay_minutes, -2), {2 * LATE_THRESHOLD_MINUTES}) AS capped_delay",
    )


def _leave_one_out_mean(column: str, network_mean: float) -> Column:
    """Return the smoothed mean over the train's other training runs. A train has at most one run per day."""
    train_window = Window.partitionBy("train_id")
    weight = expr("if(is_test, 0, 1)")
    value = expr(f"if(is_test, 0, {column})")
    total = F.sum(value).over(train_window) - value + _PRIOR_RUNS * network_mean
    return total / (F.sum(weight).over(train_window) - weight + _PRIOR_RUNS)


def holdout_predictions(arrivals: DataFrame) -> DataFrame:
    """Fit on the training runs and predict ``late_probability`` for each test run.

    ``base_rate`` is the fraction of late training runs. It is the fallback prediction if either class is missing.
    """
    runs = build_examples(arrivals)
    training_df = runs.filter("NOT is_test")
    base_rate, mean_delay = training_df.selectExpr(
        "coalesce(avg(label), 0.5D)", "avg(capped_delay)"
    ).first()
    if mean_delay is None or base_rate in (0, 1):
        predictions = runs.withColumn("late_probability", lit(base_rate))
    else:
        features = array(
            _leave_one_out_mean("label", base_rate),
            _leave_one_out_mean("capped_delay", mean_delay),
            log("n_stops"),
        )
        runs = runs.withColumn("features", array_to_vector(features))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            runs.filter("NOT is_test")
        )
        predictions = model.transform(runs).withColumn(
            "late_probability", vector_to_array("probability")[1]
        )
    return predictions.filter("is_test").selectExpr(
        *RUN_KEY,
        "label = 1 AS is_late",
        "late_probability",
        f"{base_rate}D AS base_rate",
    )


def quality(predictions: DataFrame) -> Row:
    """Return the ROC AUC and the Brier scores (mean squared errors) of the model and the base-rate baseline."""
    metrics = predictions.selectExpr(
        "count(*) AS n_runs",
        "count_if(is_late) AS n_late",
        "avg(pow(late_probability - int(is_late), 2)) AS model_error",
        "avg(pow(base_rate - int(is_late), 2)) AS baseline_error",
    ).first()
    auc = None
    if 0 < metrics.n_late < metrics.n_runs:
        evaluation_df = predictions.selectExpr(
            "late_probability AS rawPrediction", "double(is_late) AS label"
        )
        auc = BinaryClassificationEvaluator().evaluate(evaluation_df)
    return Row(**metrics.asDict(), area_under_roc=auc)
