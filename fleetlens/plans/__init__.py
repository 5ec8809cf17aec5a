"""Jobs that modify the warehouse: the nightly stages, recovery and maintenance.

Each module defines the job itself, which takes a :class:`~fleetlens.sources.warehouse.Warehouse`, and,
where applicable, a ``(spark, source)`` entry point that runs it on a copy of an input folder.
"""
