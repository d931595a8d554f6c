"""Predict a run's final delay at each stop.

The remaining change in delay is modelled as a sum of three effects. Each is the median residual after
the previous effects, as in Tukey's median polish: incidents are rare, large outliers, so a mean
would bias every forecast. An effect is shrunk toward zero when it has few training examples,
and is zero for unseen trains or stations.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from railclock.operators.joins import null_safe_join
from railclock.schemas import STOP_KEY
from railclock.sources.scratch import materialize


class Effect(NamedTuple):
    """An additive effect in minutes of delay per unit of ``scale``, fitted for each group of ``keys``."""

    keys: tuple[str, ...]
    scale: str
    prior_examples: int


EFFECTS = (
    # Typical delay the train accumulates per stop.
    Effect(("train_id",), "stops_left", prior_examples=5),
    # Late trains make up time, and early ones wait.
    Effect(("delay_band",), "stops_left", prior_examples=20),
    # Residual specific to this train's remaining route from this station.
    Effect(("train_id", "station_code"), "1", prior_examples=5),
)

# Bucket edges for the current delay, in minutes. The first two give zero delay its own bucket.
_DELAY_BAND_EDGES = (0, 0.01, 1, 3, 10, 30)


def build_examples(arrivals: DataFrame) -> DataFrame:
    """Filter ``label_arrivals`` output to rows before the final stop with non-null current and final delays."""
    valid_arrivals = arrivals.filter(
        "delay_minutes IS NOT NULL AND final_delay_minutes IS NOT NULL"
    )
    return valid_arrivals.filter("stop_number < final_stop_number")


def _with_baseline_prediction(df: DataFrame) -> DataFrame:
    band_expr = " + ".join(
        f"int(delay_minutes >= {edge})" for edge in _DELAY_BAND_EDGES
    )
    return df.selectExpr(
        "*",
        "n_stops - stop_number AS stops_left",
        f"{band_expr} AS delay_band",
        "delay_minutes AS predicted_minutes",
    )


def _apply_effect(df: DataFrame, effect: Effect, effect_table: DataFrame) -> DataFrame:
    prediction = expr(f"predicted_minutes + coalesce(effect, 0) * {effect.scale}")
    return (
        null_safe_join(df, effect_table, effect.keys)
        .withColumn("predicted_minutes", prediction)
        .drop("effect")
    )


@dataclass(frozen=True)
class FinalDelayModel:
    """Additive model with one lookup table per effect. Tables grow with fleet size, so they are kept as DataFrames."""

    tables: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, training_df: DataFrame) -> "FinalDelayModel":
        """Fit the model on the output of ``build_examples``."""
        df = _with_baseline_prediction(training_df)
        tables = []
        for effect in EFFECTS:
            median_residual = f"percentile_approx((final_delay_minutes - predicted_minutes) / {effect.scale}, 0.5)"
            shrunk_effect = expr(
                f"{median_residual} * count(*) / (count(*) + {effect.prior_examples}) AS effect"
            )
            tables.append(
                materialize(df.groupBy(*effect.keys).agg(shrunk_effect), "effect")
            )
            df = _apply_effect(df, effect, tables[-1])
        return cls(tuple(tables))

    def predict(self, arrivals: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` using only the train, station, stop number, ``n_stops`` and current delay."""
        df = _with_baseline_prediction(arrivals)
        for effect, effect_table in zip(EFFECTS, self.tables):
            df = _apply_effect(df, effect, effect_table)
        return df.select(*arrivals.columns, "predicted_minutes")


def predict_holdout(arrivals: DataFrame) -> DataFrame:
    """Fit on the training split of ``label_arrivals`` output and predict on the test split."""
    examples = build_examples(arrivals)
    predictions = FinalDelayModel.fit(examples.filter("NOT is_test")).predict(
        examples.filter("is_test")
    )
    return predictions.select(
        *STOP_KEY, "delay_minutes", "final_delay_minutes", "predicted_minutes"
    )


def evaluate_predictions(predictions: DataFrame) -> Row:
    """Return the mean absolute error, in minutes, of the model and of a baseline that assumes no change in delay."""
    return predictions.selectExpr(
        "count(*) AS n_examples",
        "avg(abs(predicted_minutes - final_delay_minutes)) AS model_error",
        "avg(abs(delay_minutes - final_delay_minutes)) AS baseline_error",
    ).first()
