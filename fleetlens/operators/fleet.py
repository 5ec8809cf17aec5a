"""Mappings from registered trackers to vehicles, companies and depots."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_lookup

MEMBER_COLUMNS = (
    "company_id",
    "deviceid",
    "vehicle_id",
    "registration_num",
    "zone",
    "sub_zone",
)


class Fleet:
    """The fleet dimension tables and the derived views that jobs join to.

    These tables grow with the fleet, so none of them is given a broadcast hint.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read_table = read_table

    @cached_property
    def device_map(self) -> DataFrame:
        return self._read_table("device_vehicle_map").withColumnRenamed(
            "vehicleid", "vehicle_id"
        )

    @cached_property
    def vehicles(self) -> DataFrame:
        return self._read_table("company_vehicles_new")

    @cached_property
    def registry(self) -> DataFrame:
        return self._read_table("devices").withColumnRenamed("id", "deviceid")

    @cached_property
    def vehicle_types(self) -> DataFrame:
        return self._read_table("vehicle_zones")

    def members(self, *columns: str) -> DataFrame:
        """Return distinct values of ``columns`` (default: all) for registered devices mapped to known vehicles."""
        columns = columns or MEMBER_COLUMNS
        registered_mappings = self.device_map.join(
            self.registry, "deviceid", "left_semi"
        ).distinct()
        vehicles = self.vehicles.select(
            [name for name in self.vehicles.columns if name in ("vehicle_id", *columns)]
        )
        return (
            join_lookup(registered_mappings, vehicles.distinct(), ["vehicle_id"])
            .select(*columns)
            .distinct()
        )

    def depots(self) -> DataFrame:
        """Return distinct (``company_id``, ``sub_zone``, ``deviceid``) rows; a vehicle without a sub-zone has no depot."""
        return self.members("company_id", "sub_zone", "deviceid").filter(
            F.col("sub_zone").isNotNull()
        )

    def sizes(self) -> DataFrame:
        """Count distinct devices per ``company_id`` as ``fleet_devices``."""
        return (
            self.members("company_id", "deviceid")
            .groupBy("company_id")
            .agg(F.count("*").alias("fleet_devices"))
        )

    def per_company(self, df: DataFrame) -> DataFrame:
        """Join each row to every company that has its ``deviceid``, dropping unmatched rows."""
        return join_lookup(df, self.members("company_id", "deviceid"), ["deviceid"])
