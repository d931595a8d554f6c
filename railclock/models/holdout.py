"""Split runs into training and test sets by service date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit, max_by

from railclock.operators.delays import build_series_from_stops
from railclock.operators.records import get_valid_entries
from railclock.operators.stops import number_stop_states, stop_states
from railclock.schemas import RUN_KEY, STOP_KEY
from railclock.sources.scratch import materialize


def label_arrivals(snapshots: DataFrame, test_days: int = 7) -> DataFrame:
    """Build the delay series with the run-level features and labels needed for forecasting.

    Adds ``n_stops`` from the timetable, the labels ``final_stop_number`` and ``final_delay_minutes``,
    and ``is_test``, which is true for the last ``test_days`` service dates.
    """
    run_window = Window.partitionBy(*RUN_KEY)
    stops = number_stop_states(stop_states(get_valid_entries(snapshots))).withColumn(
        "n_stops", count("*").over(run_window)
    )
    label_cols = {
        "final_stop_number": F.max("stop_number").over(run_window),
        "final_delay_minutes": max_by("delay_minutes", "stop_number").over(run_window),
    }
    arrivals = build_series_from_stops(stops, keep=["n_stops"]).withColumns(label_cols)
    arrivals = materialize(
        arrivals.select(
            *STOP_KEY, "stop_number", "delay_minutes", "n_stops", *label_cols
        ),
        "arrivals",
    )
    max_date = arrivals.selectExpr("max(train_instance_date)").first()[0]
    return arrivals.withColumn(
        "is_test", datediff(lit(max_date), "train_instance_date") < test_days
    )
