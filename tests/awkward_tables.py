"""Generates a small random input dataset with many ties, boundary timestamps, nulls and duplicates.

All data, including the malformed attribute strings, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.helpers import BACK, LOST, make_ledger_row, write_tables

DEVICES = [-3, 0, *range(1, 15), 2**40]
VEHICLES = [*range(1, 19), 2**41]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "North",
    "north",
    "North ",
    "Ñandú",
    "～",
    "\U0001f69a",
    'a,"b"\\',
    "two\r\nlines",
    "é" * 120,
]
PLATES = [
    None,
    "",
    "TBA",
    "tba",
    "AB-123",
    "ab 123",
    "AB123",
    "ÄB123",
    "--",
    "Z9",
    "～",
    "\U0001f69a",
    " x,y ",
]
ALARM_JSON_TEMPLATES = [
    *['{"alarm":"%s"}'] * 14,
    '{"speed":1.5,"ok":true,"io":{"a":1,"a":2},"alarm":"%s"}',
    '{\n "alarm" : "%s",\n "alarm": "sos", "n": "12", "": [] }',
    '{"\\u0061larm":"%s"}',
    '{"alarm":null,"alarm":"%s"}',
    '{"alarm":["%s"]}',
    '{"alarm":"%s","spe',
    '{"alarm":"%s"}}',
    "{'alarm':'%s'}",
    '[{"alarm":"%s"}]',
]
EVENT_TYPE_WEIGHTS = {
    LOST: 30,
    BACK: 26,
    "alarm": 30,
    "ignitionOn": 6,
    "ignitionOff": 6,
    "geofenceEnter": 6,
    "geofenceExit": 6,
    "deviceOffline": 2,
    "deviceOnline ": 1,
    "Alarm": 1,
}
# Seconds of the day at or next to time bucket, session gap and window boundaries.
BOUNDARY_SECONDS = [
    0,
    0,
    1,
    299,
    300,
    600,
    601,
    900,
    1200,
    1800,
    3599,
    3600,
    7200,
    43200,
    85500,
    85800,
    86100,
    86399,
    86399,
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (91.0, 3.0),
    (6.5, -181.0),
    (float("nan"), 3.0),
    (90.0, 180.0),
    (0.0, -180.0),
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    ids = iter(rng.sample(range(-2000, 20000), 6000))

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def generate_coordinates() -> tuple[float, float]:
        near_origin = (
            rng.randint(-3, 3) / 128 + 0.001,
            rng.randint(-5, 5) / 64 + rng.random() / 500,
        )
        return choice(EDGE_CASE_COORDINATES) if rng.random() < 0.2 else near_origin

    positions = [
        (position_id, *generate_coordinates(), choice(EDGE_CASE_STRINGS))
        for position_id in range(300)
    ]

    def generate_event(day_offsets: list[int]) -> dict:
        event_type = rng.choices(
            list(EVENT_TYPE_WEIGHTS), list(EVENT_TYPE_WEIGHTS.values())
        )[0]
        timestamp = datetime(2026, 1, 20) + timedelta(
            choice(day_offsets),
            choice(BOUNDARY_SECONDS),
            choice([0, 0, 0, 1, 600_000, 999_999]),
        )
        alarm_type = choice(
            [
                "powerCut",
                "hardAcceleration",
                "hardBraking",
                "hardCornering",
                "powerRestored",
            ]
        )
        position = choice(
            [(None,) * 4, (9999, None, None, None), *rng.sample(positions, 3)]
        )
        reporting_devices = [
            None,
            1,
            1,
            1,
            *(DEVICES[:-2] if timestamp.month == 1 else DEVICES[:-5]),
            DEVICES[-1],
        ]
        return {
            "id": next(ids) * 1_000_003,
            "type": event_type,
            "servertime": timestamp,
            "eventtime": timestamp,
            "deviceid": choice(reporting_devices),
            "geofenceid": choice([None, 1, 1, 2]),
            "attributes": (
                choice(ALARM_JSON_TEMPLATES) % alarm_type
                if event_type.lower() == "alarm"
                else choice([None, "", "{}", " { } ", "7"])
            ),
            **dict(
                zip(
                    ("positionid", "event_latitude", "event_longitude", "address"),
                    position,
                )
            ),
        }

    log_events = [generate_event([0, 1, 4, 5, 11, 12, 13, 17, 18]) for _ in range(2500)]
    log_events += [
        row | {"id": next(ids) * 1_000_003}
        for row in rng.choices(log_events[:10], k=15)
    ]
    source_events = [
        generate_event([-7300, 2, 12, 18, 19, 19, 19, 20, 21, 7300]) for _ in range(500)
    ]
    source_events += [generate_event([0]) | {"eventtime": None} for _ in range(5)]
    overrides = [
        {},
        {},
        {"attributes": None},
        {"positionid": 5},
        {"eventtime": datetime(2026, 2, 10, 8)},
    ]
    source_events += [row | choice(overrides) for row in rng.sample(log_events, 100)]

    company_by_vehicle = {
        vehicle_id: choice([1, 1, 1, 2, 3, 4, 9]) for vehicle_id in VEHICLES
    }
    device_vehicle_pairs = [
        *zip(DEVICES, VEHICLES),
        *((choice(DEVICES), choice([None, 77, *VEHICLES])) for _ in range(8)),
        (55, None),
    ]
    vehicles = [
        (
            vehicle_id,
            company_id,
            choice(PLATES),
            choice(EDGE_CASE_STRINGS),
            choice([None, "", "", "", "Yard", "Yard"]),
        )
        for vehicle_id, company_id in [
            *company_by_vehicle.items(),
            *((choice(VEHICLES), choice([1, 2])) for _ in range(8)),
        ]
    ]
    durations = [0, 0, 1, 35999, 86399, 86400, 86400, 86400, 86401, 172800, -5]

    def generate_history_row(device_id: int, vehicle_id: int | None) -> tuple:
        day = date(2025, 11, 27) + timedelta(rng.randrange(42))
        offline_seconds = (
            0 if device_id == 2 else choice([*durations, rng.randrange(86400)])
        )
        return (
            company_by_vehicle.get(vehicle_id, 2),
            day,
            device_id,
            choice(EDGE_CASE_STRINGS[:5]),
            offline_seconds,
            choice([0, 0, 1, 2]),
        )

    def generate_vehicle_update(update_id: int) -> tuple:
        pulled_at = datetime(2025, 11, 1) + timedelta(
            choice([0, 29, 30, 40, 60, 61, 84, 92]), choice([0, 600, 66600])
        )
        record = (
            choice([*VEHICLES[3:], 99]),
            choice([1, 1, 2]),
            choice(PLATES[:2]),
            choice(EDGE_CASE_STRINGS[:2]),
            "Yard",
        )
        return update_id, *record, choice([1, 1, 0, 2]), pulled_at

    history = [
        generate_history_row(*pair)
        for pair in device_vehicle_pairs
        for _ in range(choice([5, 40, 60]))
    ]
    updates = [
        generate_vehicle_update(update_id) for update_id in rng.sample(range(1000), 150)
    ]
    return write_tables(
        folder,
        tc_events=source_events,
        tc_positions=positions,
        lost_visibility_log=add_duplicates(log_events),
        visibility_loss_history=add_duplicates(history),
        devices=[(device_id,) for device_id in [*DEVICES[:4], *DEVICES[5:], 66]],
        device_vehicle_map=add_duplicates(device_vehicle_pairs),
        company_vehicles_new=add_duplicates(vehicles),
        vehicle_zones=add_duplicates(
            [
                (choice([*VEHICLES, 88]), choice([None, "", "Van", "Truck"]))
                for _ in range(18)
            ]
        ),
        vehicle_updates=add_duplicates(updates),
        active_companies=[
            (1, 1, 0),
            (2, 1, 1),
            (3, None, 0),
            (4, 1, None),
            (5, 1, 0),
            (6, 2, 0),
        ],
        run_ledger=[
            make_ledger_row(3, "2026-01-21", (None, None, None)),
            make_ledger_row(4, "2026-02-07", (0, 0, 0), "vehicle_utilization"),
            make_ledger_row(5, "2026-02-07", (1, 0, 0)),
            make_ledger_row(9, "2026-02-08"),
            make_ledger_row(12, "2026-02-09"),
            make_ledger_row(13, "2026-02-09"),
            make_ledger_row(20, "2026-02-10"),
        ],
    )
