"""Hourly forecasts of likes, intents and purchases.

A forecast is the product of the daily volume (weekday or weekend), the hour's share of daily
volume and the action's share of all events. The first two are medians over days with any activity,
so a one-off spike does not distort the seasonal pattern.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaargraph.functions.clock import HOUR, period_index
from bazaargraph.operators.events import timed_events
from bazaargraph.schema import USER_ACTIONS
from bazaargraph.sources.scratch import materialize

_HOURS_OF_DAY = range(24)


class _SeasonalModel(NamedTuple):
    """Fitted model parameters. The values are None if there was no training data."""

    weekday_volume: float | None
    weekend_volume: float | None
    hour_shares: list[float | None]
    action_shares: list[float | None]

    def forecast(self) -> Column:
        volume = F.when(F.col("is_weekend"), self.weekend_volume).otherwise(
            self.weekday_volume
        )
        hour_share = F.lit(self.hour_shares)[F.col("clock")]
        action_share = F.lit(self.action_shares)[F.col("action_number")]
        return F.coalesce(volume.cast("double") * hour_share * action_share, F.lit(0.0))


def _calendar_features(hour: Column) -> dict[str, Column]:
    day = F.floor(hour / 24)
    is_weekend = F.weekday(F.date_from_unix_date(day.cast("int"))) >= 5
    return {
        "hour": hour,
        "day": day,
        "is_weekend": is_weekend,
        "clock": F.pmod(hour, F.lit(24)),
    }


def _fit_seasonal_model(hourly_counts: DataFrame) -> _SeasonalModel:
    def count_events_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, n_actual, 0))")

    def median_volume(day_filter: Column) -> Column:
        return F.coalesce(
            F.median(F.when(day_filter, F.col("volume"))), F.median("volume")
        )

    by_hour = F.array(
        *[count_events_where(f"clock = {hour}") for hour in _HOURS_OF_DAY]
    )
    by_action = [
        count_events_where(f"action_type = '{action}'").alias(action)
        for action in USER_ACTIONS
    ]
    daily_counts = (
        hourly_counts.withColumns(_calendar_features(F.col("hour")))
        .groupBy("day", "is_weekend")
        .agg(F.sum("n_actual").alias("volume"), by_hour.alias("by_hour"), *by_action)
    )
    model_params = daily_counts.agg(
        median_volume(~F.col("is_weekend")),
        median_volume(F.col("is_weekend")),
        F.array(
            *[F.expr(f"median(by_hour[{hour}] / volume)") for hour in _HOURS_OF_DAY]
        ),
        F.array(*[F.sum(action) / F.sum("volume") for action in USER_ACTIONS]),
    )
    return _SeasonalModel(*model_params.first())


def activity_forecast(
    events: DataFrame, cutoff: datetime, horizon_hours: int = 72
) -> DataFrame:
    """Return hourly ``n_actual`` and ``forecast`` per action, starting at the ``cutoff`` hour.

    The model is fitted only on earlier hours.
    """
    first_hour = period_index(F.lit(cutoff), HOUR)
    hourly_counts = materialize(
        timed_events(events.filter(F.col("action_type").isin(*USER_ACTIONS)))
        .groupBy(period_index("event_time", HOUR).alias("hour"), "action_type")
        .agg(F.count("*").alias("n_actual"))
    )
    model = _fit_seasonal_model(hourly_counts.filter(F.col("hour") < first_hour))
    return (
        events.sparkSession.range(horizon_hours, numPartitions=1)
        .withColumns(_calendar_features(first_hour + F.col("id")))
        .select(
            "*",
            F.posexplode(F.lit(list(USER_ACTIONS))).alias(
                "action_number", "action_type"
            ),
        )
        .join(hourly_counts, ["hour", "action_type"], "left")
        .select(
            F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
            "action_type",
            F.coalesce("n_actual", F.lit(0)).alias("n_actual"),
            model.forecast().alias("forecast"),
        )
    )
