"""The persisted event log: live partitions, the archive, and each device's status as of midnight."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from fleetlens.folders import Folder
from fleetlens.operators.events import (
    DAY_COLUMN,
    DayRange,
    is_status_event,
    get_latest_per_device,
)
from fleetlens.operators.joins import prefilter_by_ids, exclude_known_ids
from fleetlens.sources import schemas
from fleetlens.sources.tables import DailyTable

# Sorting by type lets the status and alarm filters skip most row groups.
_LAYOUT = {
    "schema": schemas.LOG,
    "day_column": DAY_COLUMN,
    "time_column": "servertime",
    "sort_by": ["type"],
}


class EventLog(DailyTable):
    """The live event log. Data before the retention cutoff is complete only when combined with its ``archive``."""

    def __init__(self, folder: Folder, archive_folder: Folder, as_reader: bool = False):
        super().__init__(folder, **_LAYOUT, as_reader=as_reader)
        self.archive = DailyTable(archive_folder, **_LAYOUT, as_reader=as_reader)
        self.archive._summaries = self._summaries

    def all_days(self) -> list[date]:
        return sorted({*self.days(), *self.archive.days()})

    def exists(self) -> bool:
        return bool(self.all_days())

    def day_range(self) -> DayRange:
        days = self.all_days()
        return DayRange(days[0], days[-1]) if days else DayRange(None, None)

    def with_archive(self, days: Collection[date] | None = None) -> DataFrame:
        """Read events from both the live log and the archive, optionally limited to ``days``."""
        return (
            self.read(days).union(self.archive.read(days))
            if self.archive.exists()
            else self.read(days)
        )

    def unlogged(self, events: DataFrame) -> DataFrame:
        """Return the events whose id is in neither the live log nor the archive. This makes loads idempotent."""
        return (
            exclude_known_ids(events, prefilter_by_ids(events, self.with_archive()))
            if self.exists()
            else events
        )

    def from_day(self, first_day: date) -> DataFrame:
        """Return the daily rule's input: events from ``first_day`` onward, plus each device's last prior status.

        A device's last status can be arbitrarily old, so it is carried forward between runs in the log's summary.
        """
        days = self.all_days()
        recent_events = self.with_archive([day for day in days if day >= first_day])
        prior_statuses = self.summary(
            [day for day in days if day < first_day],
            _get_latest_statuses,
            self.with_archive,
        )
        return recent_events.unionByName(prior_statuses, allowMissingColumns=True)


def _get_latest_statuses(events: DataFrame, earlier: DataFrame | None) -> DataFrame:
    statuses = events.filter(is_status_event()).select(
        "deviceid", "servertime", "id", "type", DAY_COLUMN
    )
    return get_latest_per_device(
        statuses if earlier is None else statuses.union(earlier)
    )
