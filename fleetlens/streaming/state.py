"""Incremental state storage: each batch appends a delta layer instead of rewriting the full state."""

from collections.abc import Callable

from fleetlens.folders import Folder
from fleetlens.sources.tables import replace_folder, set_aside


class LayeredState:
    """A periodically rewritten base snapshot, plus the delta layers that later batches have added.

    Each is an atomically written folder. Names start with ``batch`` and sort in write order.
    """

    def __init__(self, job_folder: Folder):
        self._job_folder = job_folder
        self._bases = job_folder / "state"

    def layers(self) -> list[Folder]:
        """Return the current base followed by its delta layers, or an empty list before the first batch."""
        base_names = self._bases.names("batch")
        if not base_names:
            return []
        base = self._bases / base_names[-1]
        return [
            base,
            *(base / "since" / name for name in (base / "since").names("batch")),
        ]

    def start_anew(self, name: str, write_fn: Callable[[Folder], None]) -> None:
        """Write a new base snapshot. Retain the previous one for active readers and move older ones aside to expire."""
        replace_folder(self._bases, name, write_fn)
        for stale_name in self._bases.names("batch")[:-2]:
            set_aside(self._bases / stale_name, self._job_folder)

    def add(self, name: str, write_fn: Callable[[Folder], None]) -> None:
        replace_folder(
            self._bases / self._bases.names("batch")[-1] / "since", name, write_fn
        )
