"""Offline seconds expressed as percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.clock import DAY, as_column


def truncated_percent_of_day(seconds: Column | str) -> Column:
    """Return ``seconds`` as a percentage of a day, truncated toward zero to three decimal places.

    Uses integer division because floating-point error makes a few dozen durations 0.001 too low.
    """
    thousandths = F.call_function("div", as_column(seconds) * 100_000, F.lit(DAY))
    return thousandths / 1000.0


def visibility_percent(
    offline_seconds: Column | str, device_days: Column | str
) -> Column:
    """Return the unrounded percentage of ``device_days`` spent online, or null if ``device_days`` is zero."""
    return 100 * (
        1 - F.try_divide(offline_seconds, as_column(device_days).cast("long") * DAY)
    )
