"""Forecast daily sales with a linear trend and day-of-week seasonality."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, when

from tillhouse.functions.money import revenue

_DAYS_PER_WEEK = 7


def forecast_sales(
    silver: DataFrame, start_date: date, end_date: date, horizon: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Fit on the inclusive date range and return (category, date, forecast) for `horizon` more days.

    The least-squares fit has a closed form: each weekday's line passes through that weekday's mean
    day and mean sales, and the shared slope comes from the mean-centered days. The fit is linear
    in the sales, so it needs only one aggregation and no zero-filling of missing days.
    """
    n_days = (end_date - start_date).days + 1
    if n_days <= _DAYS_PER_WEEK:
        raise ValueError("a trend needs more than a week of history")
    days_by_weekday = [
        range(start, n_days, _DAYS_PER_WEEK) for start in range(_DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_squares = sum(
        (day - mean_days[day % _DAYS_PER_WEEK]) ** 2 for day in range(n_days)
    )

    history = silver.withColumn("day", datediff("date", lit(start_date)))
    weekday = col("day") % _DAYS_PER_WEEK
    centered_day = col("day") - lit(mean_days)[weekday]
    levels = [
        F.sum(when(weekday == days.start, revenue()).otherwise(0)) / len(days)
        for days in days_by_weekday
    ]
    coefficients = (
        history.filter(col("day").between(0, n_days - 1))
        .groupBy("category")
        .agg(
            (F.sum(centered_day * revenue()) / sum_squares).alias("slope"),
            array(*levels).alias("levels"),
        )
    )

    def predict(day: int) -> Column:
        value = col("levels")[day % _DAYS_PER_WEEK] + col("slope") * (
            day - mean_days[day % _DAYS_PER_WEEK]
        )
        return struct(
            lit(start_date + timedelta(day)).alias("date"), value.alias("forecast")
        )

    return coefficients.select(
        "category", inline(array(*map(predict, range(n_days, n_days + horizon))))
    )
