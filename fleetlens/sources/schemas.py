"""Schemas for all input and output tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_EVENTS = _build_schema(
    id=_LONG,
    type=_TEXT,
    eventtime=_TIME,
    deviceid=_LONG,
    positionid=_LONG,
    geofenceid=_LONG,
    attributes=_TEXT,
    maintenanceid=_LONG,
)
POSITIONS = _build_schema(id=_LONG, latitude=_DOUBLE, longitude=_DOUBLE, address=_TEXT)
LOG = _build_schema(
    id=_LONG,
    type=_TEXT,
    servertime=_TIME,
    deviceid=_LONG,
    positionid=_LONG,
    geofenceid=_LONG,
    attributes=_TEXT,
    maintenanceid=_LONG,
    event_latitude=_DOUBLE,
    event_longitude=_DOUBLE,
    address=_TEXT,
)
ANALYSIS = _build_schema(
    company_id=_LONG,
    report_date=_DATE,
    deviceid=_LONG,
    zone=_TEXT,
    offline_duration=_LONG,
    power_cut=_INT,
)
VISIBILITY_REPORT = _build_schema(
    cnt=_LONG,
    report_date=_DATE,
    registration_num=_TEXT,
    zone=_TEXT,
    sub_zone=_TEXT,
    vehicle_type=_TEXT,
    visibility=_DOUBLE,
    visibility_loss=_DOUBLE,
    offline_duration=_LONG,
    year=_INT,
    month=_INT,
    day=_INT,
    week_num=_INT,
    count=_LONG,
    is_sunday=_TEXT,
    week_desc=_TEXT,
    company_id=_LONG,
)
SAFETY_REPORT = _build_schema(
    id=_LONG,
    type=_TEXT,
    servertime=_TIME,
    deviceid=_LONG,
    positionid=_LONG,
    geofenceid=_LONG,
    alarm_type=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    address=_TEXT,
    report_date=_DATE,
)
OUTAGES = _build_schema(
    start_id=_LONG,
    deviceid=_LONG,
    started_at=_TIME,
    ended_at=_TIME,
    seconds=_LONG,
    unknown_events=_LONG,
)
QUARANTINED_EVENTS = StructType([*SOURCE_EVENTS, StructField("verdict", _TEXT)])
STALE_DEVICES = _build_schema(deviceid=_LONG, since=_DATE)
REJECTED_RECORDS = _build_schema(dump=_TEXT, raw_record=_TEXT)

DEVICES = _build_schema(id=_LONG)
DEVICE_MAP = _build_schema(deviceid=_LONG, vehicleid=_LONG)
VEHICLES = _build_schema(
    vehicle_id=_LONG,
    company_id=_LONG,
    registration_num=_TEXT,
    zone=_TEXT,
    sub_zone=_TEXT,
)
VEHICLE_TYPES = _build_schema(vehicle_id=_LONG, vehicle_type=_TEXT)
VEHICLE_UPDATES = _build_schema(
    update_id=_LONG,
    vehicle_id=_LONG,
    company_id=_LONG,
    registration_num=_TEXT,
    zone=_TEXT,
    sub_zone=_TEXT,
    active=_INT,
    pulled_at=_TIME,
)
VEHICLE_VERSIONS = _build_schema(
    vehicle_id=_LONG,
    version=_INT,
    company_id=_LONG,
    registration_num=_TEXT,
    zone=_TEXT,
    sub_zone=_TEXT,
    active=_INT,
    valid_from=_TIME,
    valid_to=_TIME,
)

POINTS_OF_INTEREST = _build_schema(
    poi_id=_LONG, name=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE
)
COMPANY_DETAILS = _build_schema(company_id=_LONG, name=_TEXT, company_status=_INT)
CARRIERS = _build_schema(carrier_id=_LONG, name=_TEXT, company_id=_LONG)
CREW = _build_schema(person_id=_LONG, name=_TEXT, company_id=_LONG, vehicle_id=_LONG)

COMPANIES = _build_schema(company_id=_LONG, company_status=_INT, processed=_INT)
SETTINGS = _build_schema(start_time=_TEXT, end_time=_TEXT)
LEDGER = _build_schema(
    id=_LONG,
    report_type=_TEXT,
    start_date=_TIME,
    end_date=_TIME,
    is_sunday=_INT,
    modelled_status=_INT,
    ingested_status=_INT,
    visibility=_INT,
    visibility_check=_INT,
    eco_driving_etl=_INT,
)

BY_TABLE = {
    "tc_events": SOURCE_EVENTS,
    "tc_positions": POSITIONS,
    "lost_visibility_log": LOG,
    "visibility_loss_history": ANALYSIS,
    "devices": DEVICES,
    "device_vehicle_map": DEVICE_MAP,
    "company_vehicles_new": VEHICLES,
    "vehicle_zones": VEHICLE_TYPES,
    "vehicle_updates": VEHICLE_UPDATES,
    "points_of_interest": POINTS_OF_INTEREST,
    "company_details": COMPANY_DETAILS,
    "company_vehicles": VEHICLES,
    "third_party_carriers": CARRIERS,
    "company_drivers": CREW,
    "active_companies": COMPANIES,
    "report_settings": SETTINGS,
    "run_ledger": LEDGER,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` against the column names and types in ``schema`` and select those columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: " + "; ".join(mismatches))
    return df.select(schema.names)
