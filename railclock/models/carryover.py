"""Estimate how much of a train's delay carries over from one stop to the next."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr


def fit_delay_carryover(delay_series: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit a least-squares regression of each stop's delay on the previous stop's delay, per train.

    A slope below 1 means that the timetable absorbs delays. Trains whose previous delays have zero
    variance are excluded because the slope is undefined.
    """
    points = delay_series.selectExpr(
        "train_id", "previous_delay_minutes AS x", "delay_minutes AS y"
    ).dropna()
    moments = points.groupBy("train_id").agg(
        expr("count(*) AS n_points"),
        expr("covar_pop(x, y) AS covariance"),
        *(avg(name).alias(f"mean_{name}") for name in "xy"),
        *(
            expr(
                f"if(min({name}) < max({name}), var_pop({name}), NULL) AS variance_{name}"
            )
            for name in "xy"
        ),
    )
    return moments.filter(
        f"n_points >= {min_points} AND variance_x IS NOT NULL"
    ).selectExpr(
        "train_id",
        "n_points",
        "covariance / variance_x AS slope",
        "mean_y - slope * mean_x AS intercept",
        "slope * covariance / variance_y AS r_squared",
    )
