"""Signal coverage reports: where trackers go offline and where they reconnect."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.geo import distance_km, grid_cell
from fleetlens.operators.events import position_fixes
from fleetlens.operators.graph import with_component
from fleetlens.operators.joins import join_lookup
from fleetlens.operators.sequences import with_nearest_event
from fleetlens.sources.inputs import Inputs, Source


def movement_while_offline(
    spark: SparkSession, source: Source, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return closed outages with a position fix shortly before and after, and the distance between the fixes."""
    inputs = Inputs.of(spark, source)
    fixes = position_fixes(inputs.log)
    closed_outages = inputs.outages.dropna(subset="ended_at")
    with_prior_fix = with_nearest_event(
        closed_outages, "started_at", fixes, "before", within
    ).filter(F.col("before").isNotNull())
    return (
        with_nearest_event(
            with_prior_fix, "ended_at", fixes, "after", within, forward=True
        )
        .filter(F.col("after").isNotNull())
        .select(
            "start_id",
            "deviceid",
            "seconds",
            *(
                F.col(fix)[field].alias(f"{fix}_{field}")
                for fix in ("before", "after")
                for field in ("id", "latitude", "longitude")
            ),
            distance_km(F.col("before"), F.col("after")).alias("distance_km"),
        )
    )


def dead_zone_regions(
    spark: SparkSession,
    source: Source,
    within: timedelta = timedelta(minutes=30),
    cells_per_degree: int = 128,
    least_devices: int = 3,
) -> DataFrame:
    """Find grid cells where several trackers lost signal and merge cells sharing an edge or corner into regions.

    Each outage is located at its device's last known position. ``least_devices`` prevents a single
    faulty tracker from marking a cell as a dead zone.
    """
    inputs = Inputs.of(spark, source)
    # Cell ids are row-major, with a padding column so that adjacency does not wrap to the next row.
    row_stride = 360 * cells_per_degree + 2
    cells = materialize(
        with_nearest_event(
            inputs.outages, "started_at", position_fixes(inputs.log), "fix", within
        )
        .filter(F.col("fix").isNotNull())
        .groupBy(
            grid_cell("fix.latitude", cells_per_degree).alias("cell_y"),
            grid_cell("fix.longitude", cells_per_degree).alias("cell_x"),
        )
        .agg(
            F.count("*").alias("outages"), F.count_distinct("deviceid").alias("devices")
        )
        .filter(F.col("devices") >= least_devices)
        .withColumn("cell", F.col("cell_y").cast("long") * row_stride + F.col("cell_x"))
    )
    forward_neighbor = F.explode(
        F.array(
            *(
                F.col("cell") + offset
                for offset in (1, row_stride - 1, row_stride, row_stride + 1)
            )
        )
    )
    edges = cells.select(
        F.col("cell").alias("behind"), forward_neighbor.alias("cell")
    ).join(cells, "cell", "left_semi")
    cell_components = with_component(cells, "cell", edges)
    regions = cell_components.groupBy("component").agg(
        F.min_by("cell_y", "cell").alias("region_y"),
        F.min_by("cell_x", "cell").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("outages").alias("region_outages"),
    )
    return join_lookup(cell_components, regions, ["component"]).drop(
        "cell", "component"
    )
