"""Synthetic fleet datasets with edge cases more extreme than real data."""

import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from fieldmeter.queries.tables import TABLE_SCHEMAS
from tests.support import NAN, at, generate_skewed_rows, write_file

# Synthetic examples of manually entered timestamps, many deliberately invalid.
TIMESTAMP_STRINGS = [
    "2025-03-30 02:30:00",
    "2024-10-27T02:30:00.123456789",
    "  2025-03-09 02:30:00Z ",
    "2025-03-01 00:10:00+05:30",
    "2025-03-01T23:10:00.5-0330",
    "2025-03-01 10:00:00-00:30",
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01 10:00:001",
    "2025-03-01 10:00:00.",
    "2025-03-01 10:00:00\n",
    "2025-03-01",
    "noon",
    "",
    None,
]

# Synthetic file names with characters that are special in paths, URIs and globs.
FILE_NAMES = [
    "{day}_gate 1 (2).parquet",
    "gate+2%41[{day}]=é:.parquet",
    "_2025-02-30_{day}.parquet",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every fleet table as Parquet; tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_file(
            folder / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(schema)
        )
    return str(folder)


def _generate_deliveries(rows: list[tuple], rng: random.Random) -> list[tuple]:
    deliveries = []
    for row in rows:
        gateway = rng.randrange(len(FILE_NAMES))
        arrived_at = at(rng.choice([5, 12, 14, 21]), hours=gateway)
        deliveries.append(
            (FILE_NAMES[gateway].format(day=arrived_at.date()), arrived_at, *row)
        )
    return deliveries


def _generate_spot_checks(rng: random.Random) -> list[tuple]:
    checks = []
    for sensor, time, kind, value, battery in dict.fromkeys(
        generate_skewed_rows(400, seed=3)
    ):
        noise = rng.choices([rng.gauss(0, 0.3), rng.gauss(0, 30), NAN], [30, 2, 1])[0]
        checks.append(
            (
                sensor,
                time,
                kind,
                value,
                battery,
                None if value is None else 1.03 * value + 0.5 + noise,
            )
        )
    checks += [("stuck", at(hours=hour), "flat", 0.5, 80.0, 0.75) for hour in range(12)]
    checks += [("lone", at(), "rare", 3.0, 80.0, 4.0)]
    return [(check_id, *check) for check_id, check in enumerate(checks)]


def write_edge_case_fleet(folder: Path) -> str:
    """Write tables with heavy skew, duplicates, infinities, constant groups, unusual names and out-of-order data."""
    rng = random.Random(7)
    readings = generate_skewed_rows(1200) + [
        ("stuck", at(hours=hour), "flat", 0.1, 80.0) for hour in range(30)
    ]
    readings += [
        ("untimed", None, "silent", None, None),
        ("hot", at(7) - timedelta(microseconds=1), "light", -0.0, 0.0),
    ]
    manual_rows = [
        (rng.choice(TIMESTAMP_STRINGS), *row)
        for row in generate_skewed_rows(120, seed=2)
    ]
    return write_tables(
        folder,
        readings=readings,
        daily_readings=_generate_deliveries(
            generate_skewed_rows(600, seed=1) + readings[:100], rng
        ),
        submissions=[
            (i // 2, row[1], row[0], *row[3:], None)
            for i, row in enumerate(manual_rows)
        ],
        spot_checks=_generate_spot_checks(rng),
        calibration_params=[
            ("temperature", 1.1, -2.0),
            ("None", 2.0, 1.0),
            ("wind", 3.0, 0.0),
        ],
        value_ranges=[
            ("temperature", None, 80.0),
            ("humidity", 40.0, None),
            ("light", None, None),
        ],
    )
