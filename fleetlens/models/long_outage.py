"""Predict at the start of an outage whether it will be a long one."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.calendar import is_sunday
from fleetlens.functions.clock import to_day, interval_literal, timestamp_ntz_literal
from fleetlens.models.logistic import fit_logistic_regression, quantize
from fleetlens.operators.events import filter_power_cuts
from fleetlens.operators.joins import join_lookup
from fleetlens.operators.sequences import with_nearest_event
from fleetlens.sources.inputs import Inputs, Source

_EVENING_HOUR = 18
_POWER_CUT_WINDOW = timedelta(minutes=15)
_FLAPPING_WINDOW = timedelta(minutes=10)


def long_outage_prediction(
    spark: SparkSession,
    source: Source,
    since: datetime = datetime(2026, 2, 1),
    long: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Predict the probability of lasting at least ``long`` for each outage starting at or after ``since``.

    The actual label is returned as ``is_long``, which is null for an open outage still below the threshold.
    To avoid data leakage, the model is trained on outages whose outcome was known at ``since``, and
    features use no data from after an outage's start.
    """
    inputs = Inputs.of(spark, source)
    is_long = F.when(F.col("seconds") >= long.total_seconds(), 1).when(
        F.col("ended_at").isNotNull(), 0
    )
    columns = ["start_id", "deviceid", "started_at", "is_long"]
    outages = materialize(
        with_nearest_event(
            inputs.outages,
            "started_at",
            filter_power_cuts(inputs.log),
            "cut",
            _POWER_CUT_WINDOW,
        )
        .withColumns(
            {
                "is_long": is_long,
                "day": to_day("started_at"),
                "was_cut": F.col("cut").isNotNull(),
            }
        )
        .select(*columns, "day", "was_cut")
    )
    features = {
        "earlier_long": quantize(F.log1p("long_outages"), 0.25),
        "earlier_short": quantize(F.log1p("short_outages"), 0.25),
        "after_power_cut": F.col("was_cut").cast("int"),
        "flapping": F.col("previous").isNotNull().cast("int"),
        "evening": (F.hour("started_at") >= _EVENING_HOUR).cast("int"),
        "sunday": is_sunday("day").cast("int"),
    }
    # Shift start times by one microsecond so that an outage does not match itself.
    shifted_start = F.col("started_at") + interval_literal(timedelta.resolution)
    start_events = outages.select(
        "deviceid", shifted_start.alias("servertime"), F.col("start_id").alias("id")
    )
    with_previous = with_nearest_event(
        outages, "started_at", start_events, "previous", _FLAPPING_WINDOW
    )
    with_features = join_lookup(
        with_previous, _count_prior_outages(outages, long), ["deviceid", "day"]
    ).withColumns(features)
    dataset = materialize(with_features.select(*columns, *features))
    training_set = dataset.filter(
        F.col("started_at") < timestamp_ntz_literal(since - long)
    ).dropna(subset="is_long")
    probability = fit_logistic_regression(training_set, list(features), "is_long")
    return dataset.filter(F.col("started_at") >= timestamp_ntz_literal(since)).select(
        *columns, probability.alias("probability")
    )


def _count_prior_outages(outages: DataFrame, long: timedelta) -> DataFrame:
    """Count the ``long_outages`` and ``short_outages`` whose outcome was known before each ``day``, per device."""
    day_entries = F.array(
        F.struct(F.col("day"), F.lit(None).cast("int").alias("is_long")),
        F.struct(
            to_day(F.col("started_at") + interval_literal(long)).alias("day"),
            F.col("is_long"),
        ),
    )
    prior_days_window = (
        Window.partitionBy("deviceid")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_conditions = {
        "long_outages": F.col("is_long") == 1,
        "short_outages": F.col("is_long") == 0,
    }
    return (
        outages.select("deviceid", F.inline(day_entries))
        .groupBy("deviceid", "day")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(prior_days_window))
                for name in count_conditions
            }
        )
    )
