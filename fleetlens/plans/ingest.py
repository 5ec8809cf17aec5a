"""Load the event log from file dumps of the source database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.plans.extract import append_new_events
from fleetlens.session import run_concurrently
from fleetlens.sources import schemas
from fleetlens.sources.text_files import RAW_RECORD, read_csv_dump, read_json_dump
from fleetlens.sources.warehouse import Warehouse


def load_from_dumps(
    events_csv: str, positions_json: str, warehouse: Warehouse
) -> DataFrame:
    """Append valid events from a CSV dump, enriched with positions from a JSON Lines dump; return the appended rows.

    Records that do not match the schema, or lack a required field such as the id or time, are quarantined
    with their raw text in the warehouse's ``rejected_records``.
    """
    spark = warehouse.spark
    # Spark only validates the columns that a query reads. Parse all columns once so that each record
    # is consistently classified as valid or rejected.
    events, positions = run_concurrently(
        spark,
        lambda: materialize(
            read_csv_dump(
                spark, events_csv, schemas.SOURCE_EVENTS, ["id", "type", "eventtime"]
            )
        ),
        lambda: materialize(
            read_json_dump(spark, positions_json, schemas.POSITIONS, ["id"])
        ),
    )
    is_valid = F.col(RAW_RECORD).isNull()

    rejected = warehouse.rejected_records.read().filter(
        ~F.col("dump").isin(events_csv, positions_json)
    )
    for path, records in ((events_csv, events), (positions_json, positions)):
        rejected = rejected.union(
            records.filter(~is_valid).select(F.lit(path), RAW_RECORD)
        )
    warehouse.rejected_records.replace(rejected)
    return append_new_events(
        warehouse.log, events.filter(is_valid), positions.filter(is_valid)
    )
