"""Predict which trackers will be offline for the entire next day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.calendar import is_sunday
from fleetlens.functions.clock import DAY
from fleetlens.models.logistic import fit_logistic_regression, quantize
from fleetlens.operators.history import clean_device_days, lookback_window
from fleetlens.sources.inputs import Inputs, Source


def full_loss_prediction(
    spark: SparkSession, source: Source, first_day: date = date(2025, 12, 28)
) -> DataFrame:
    """Return the probability of a full-day loss and the actual outcome for device-days on or after ``first_day``.

    The model is trained on the days before ``first_day``. A day is scored only if the previous day is in the
    history, and features use only earlier days and the calendar.
    """
    full_loss = (F.col("seconds") == DAY).cast("int")
    yesterday_window = lookback_window(1, 1)
    lost_yesterday = F.max(full_loss).over(yesterday_window)
    offline_yesterday = F.max("seconds").over(yesterday_window) / DAY
    features = {
        "lost_yesterday": lost_yesterday,
        "lost_for_three_days": F.min(full_loss).over(lookback_window(3, 1)),
        "lost_for_a_week": F.min(full_loss).over(lookback_window(7, 1)),
        "any_gap_yesterday": (offline_yesterday > 0).cast("int"),
        "offline_share_yesterday": quantize(offline_yesterday, 0.125),
        "power_cut_yesterday": F.max("had_power_cut")
        .over(yesterday_window)
        .cast("int"),
        "sunday": is_sunday("report_date").cast("int"),
        "after_sunday": is_sunday(F.date_sub("report_date", 1)).cast("int"),
    }
    columns = ["company_id", "deviceid", "report_date", "full_loss"]
    examples = materialize(
        clean_device_days(Inputs.of(spark, source).history)
        .withColumns({"full_loss": full_loss, **features})
        .dropna(subset="lost_yesterday")
        .select(*columns, *features)
    )
    is_training = F.col("report_date") < first_day
    probability = fit_logistic_regression(
        examples.filter(is_training), list(features), "full_loss"
    )
    return examples.filter(~is_training).select(
        *columns, probability.alias("probability")
    )
