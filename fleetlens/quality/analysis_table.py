"""Data quality checks for the analysis table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.calendar import month_start
from fleetlens.functions.clock import DAY
from fleetlens.operators.report import DEVICE_KEY, build_device_listings
from fleetlens.sources.inputs import Inputs, Source

_ENTRY_KEY = ["company_id", "report_date", "deviceid", "zone"]


def loss_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows, conflicting entries and rows with out-of-range values per company and day."""

    def has_conflict(column: str) -> Column:
        return F.min(column) != F.max(column)

    is_valid = F.col("offline_duration").between(0, DAY) & F.col("power_cut").isin(0, 1)
    return (
        Inputs.of(spark, source)
        .history.groupBy(_ENTRY_KEY)
        .agg(
            F.count("*").alias("rows"),
            (has_conflict("offline_duration") | has_conflict("power_cut")).alias(
                "conflicts"
            ),
            F.count_if(~is_valid).alias("impossible"),
        )
        .groupBy("company_id", "report_date")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.count_distinct("deviceid").alias("devices"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
            F.count_if("conflicts").alias("conflicting_entries"),
            F.sum("impossible").alias("impossible_rows"),
        )
        .withColumn(
            "is_clean",
            F.greatest("surplus_rows", "conflicting_entries", "impossible_rows") == 0,
        )
    )


def report_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the analysed device-days that the visibility report drops or duplicates, per company and month.

    The report joins to the current fleet, so it drops the history of a device that has left its company.
    It also repeats a device-day if the device listing or the analysis row is duplicated.
    """
    inputs = Inputs.of(spark, source)
    listing_counts = (
        build_device_listings(inputs.fleet)
        .groupBy(DEVICE_KEY)
        .agg(F.sum("copies").alias("copies"))
    )
    report_row_count = F.col("count") * F.zeroifnull("copies")
    return (
        inputs.history.groupBy(*DEVICE_KEY, "report_date")
        .count()
        .join(listing_counts, DEVICE_KEY, "left")
        .groupBy("company_id", month_start("report_date").alias("month_start"))
        .agg(
            F.count("*").alias("device_days"),
            F.count_if(report_row_count == 0).alias("left_out"),
            F.count_if(report_row_count > 1).alias("repeated"),
            F.sum(report_row_count).alias("report_rows"),
        )
    )


def compare_analyses(legacy: DataFrame, shadow: DataFrame) -> DataFrame:
    """Return the entries that differ between a legacy job's analysis table and its replacement's shadow table.

    Each row has a ``status`` of 'legacy_only', 'shadow_only' or 'differs', plus each side's row count, total
    offline seconds and maximum power-cut flag. The tables are unioned and aggregated once to avoid a join.
    """
    sides = ("legacy", "shadow")

    def value_for_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    def measures_for_side(side: str) -> Column:
        return F.array(f"{side}_rows", f"{side}_seconds", f"{side}_power_cut")

    totals = (
        legacy.withColumn("side", F.lit("legacy"))
        .unionByName(shadow.withColumn("side", F.lit("shadow")))
        .groupBy(_ENTRY_KEY)
        .agg(
            *(
                F.count(value_for_side(side, "side")).alias(f"{side}_rows")
                for side in sides
            ),
            *(
                F.sum(value_for_side(side, "offline_duration")).alias(f"{side}_seconds")
                for side in sides
            ),
            *(
                F.max(value_for_side(side, "power_cut")).alias(f"{side}_power_cut")
                for side in sides
            ),
        )
    )
    status = (
        F.when(F.col("shadow_rows") == 0, "legacy_only")
        .when(F.col("legacy_rows") == 0, "shadow_only")
        .otherwise("differs")
    )
    return totals.filter(
        measures_for_side("legacy") != measures_for_side("shadow")
    ).select(*_ENTRY_KEY, status.alias("status"), *totals.columns[len(_ENTRY_KEY) :])
