"""Fleet visibility analytics on Spark: how long trackers were offline, where, and why."""

__version__ = "0.1.0"
