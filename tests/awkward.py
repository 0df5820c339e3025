"""A small synthetic test dataset made up mostly of edge cases.

Timestamps fall on a coarse grid around month ends and daylight-saving transitions, so that keys
collide and thresholds are hit exactly. Every column has nulls, amounts include NaN and rounding
ties at nine decimal places, one hot key holds a third of the yellow rows, and most months have no
file.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripmill.schemas import CHARGES, FHV, GREEN, YELLOW, ZONE_SCHEMA, Service

NAN, INF = float("nan"), float("inf")

ZONES = [
    (1, "North", "Alder", "Boro Sector"),
    (2, "North", "Alder", "Boro/Boro"),
    (3, "North", "alder ", "boro sector"),
    (4, "South", "Boro Hill", "Yellow Sector"),
    (5, "South", None, "Airport"),
    (6, "South", "Alder", "Airport"),
    (7, "unknown", "NA", None),
    (8, "Unknown", "Nowhere", "Airport"),
    (9, None, "Cedar", "N/A"),
]

# The malformed lines are intentional.
ZONE_CSV_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","Alder","Boro Sector"',
    '2,"North","Birch, ""Old Side""",',
    '2,North, Birch ,""',
    "",
    "5,South,,Airport",
    '10,"East","Çédar\\","None"',
    '10,"East","Çédar\\","None"',
    "11.5,East,NA,N/A",
    "x12,East,Elm,Airport",
    ",East,Elm,Airport",
    "13,East,Elm",
    "14,East,Elm,Airport,",
]

_BOUNDARY_TIMESTAMPS = [
    datetime(2018, 12, 31, 23),
    datetime(2019, 1, 31, 23),
    datetime(2019, 2, 27, 17),
    datetime(2019, 3, 10, 1, 30),
    datetime(2019, 3, 31, 23),
    datetime(2019, 4, 2, 5),
    datetime(2019, 4, 2, 13),
    datetime(2019, 11, 3, 0, 30),
    datetime(2020, 3, 8, 1, 30),
    datetime(2020, 12, 31, 23),
]
_MICROSECOND = timedelta(microseconds=1)
_DURATIONS = [
    timedelta(minutes=n) for n in (-5, 0, 5, 5, 10, 10, 15, 30, 60, 360, 2000)
]
_FRACTIONS = [0.5, 2.5, -1.5, NAN, INF]
_AMOUNTS = [
    0.0,
    -0.0,
    -7.5,
    0.01,
    4.9999999995,
    12.299999999999999,
    50.0,
    1000.0,
    1000.5,
    NAN,
    INF,
]


class _TripGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values):
        return None if self.random.random() < 0.04 else self.random.choice(values)

    def amount(self) -> float | None:
        return (
            self.pick(*_AMOUNTS)
            if self.random.random() < 0.2
            else self.pick(5.0, 7.5, 8.0)
        )

    def journey(self, service: Service) -> dict:
        choice = self.random.choice
        pickup = choice(_BOUNDARY_TIMESTAMPS) + timedelta(
            minutes=5
        ) * self.random.randrange(25)
        pickup += choice(
            [timedelta(0), timedelta(0), _MICROSECOND, timedelta(seconds=0.5)]
        )
        month_index = (
            pickup.year * 12 + pickup.month - 1 + choice([0] * 8 + [1, 1, 2, -1])
        )
        zone_ids = [*range(1, 8), *range(1, 10), 1, 1, 1, 1, 4, 4, 99]
        return {
            service.pickup: self.pick(pickup),
            service.dropoff: self.pick(
                pickup + choice(_DURATIONS) + choice([0, 0, 0, 1]) * _MICROSECOND
            ),
            "pulocationid": self.pick(*zone_ids),
            "dolocationid": self.pick(*zone_ids),
            "source_month": date(month_index // 12, month_index % 12 + 1, 1),
        }

    def taxi_trip(self, service: Service) -> dict:
        amount_columns = (
            *CHARGES,
            "total_amount",
            "trip_distance",
            "airport_fee",
            "ehail_fee",
        )
        return self.journey(service) | {
            "vendorid": self.pick(1, 2, 2, 7),
            "passenger_count": self.pick(0, 1, 1, 2),
            "ratecodeid": self.pick(1, 1, 1, 1, 1, 2, 3, 99),
            "store_and_fwd_flag": self.pick("N", "N", "N", "Y", "y", " N", "", "é"),
            "payment_type": self.pick(1, 1, 1, *range(8)),
            "trip_type": self.pick(1, 2),
            **{name: self.amount() for name in amount_columns},
        }

    def fhv_trip(self) -> dict:
        base_num = self.pick(
            "HX001", "HX001", "hx001 ", " HX002", "hx002\t", "00123", "é1", "", "  "
        )
        sr_flag = self.pick(1, 1, 2, None)
        return self.journey(FHV) | {
            "dispatching_base_num": base_num,
            "sr_flag": sr_flag,
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Append duplicates that differ from their source row in at most one column."""
        duplicates = []
        for row in self.random.sample(rows, len(rows) // 3):
            column = self.random.choice(sorted(row))
            duplicates.append(row | {column: self.random.choice(rows)[column]})
        return rows + duplicates

    def reissue(
        self, rows: list[dict], service: Service, month: date, issue_no: int
    ) -> list[dict]:
        retained = [
            row
            for row in rows
            if row["source_month"] == month and self.random.random() < 0.8
        ]
        added = [self.taxi_trip(service) for _ in range(20)]
        issue_metadata = {"source_month": month, "issue_no": issue_no}
        return [row | issue_metadata for row in self.with_repeats(retained + added)]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> None:
    generator = _TripGenerator(seed)

    def write_table(name: str, rows: list[dict], schema, **type_overrides) -> None:
        columns = {
            field.name: field.type for field in to_arrow_schema(schema)
        } | type_overrides
        file_schema = pa.schema(
            {column: dtype for column, dtype in columns.items() if dtype is not None}
        )
        generator.random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, file_schema), output_dir / f"{name}.parquet"
        )

    hot_key = {"vendorid": 2, YELLOW.pickup: datetime(2010, 1, 1)}
    yellow = generator.with_repeats([generator.taxi_trip(YELLOW) for _ in range(1200)])
    yellow += [generator.taxi_trip(YELLOW) | hot_key for _ in range(800)]
    green = generator.with_repeats([generator.taxi_trip(GREEN) for _ in range(900)])
    write_table(YELLOW.table, yellow, YELLOW.file_schema)
    write_table(GREEN.table, green, GREEN.file_schema, ehail_fee=pa.float64())
    write_table(
        FHV.table,
        generator.with_repeats([generator.fhv_trip() for _ in range(1200)]),
        FHV.file_schema,
    )

    issues = [(date(2019, 3, 1), 1), (date(2019, 3, 1), 3), (date(2019, 8, 1), 1)]
    reissued = [
        row
        | {
            "passenger_count": generator.pick(
                *[row["passenger_count"]] * 20, *_FRACTIONS
            )
        }
        for issue in issues
        for row in generator.reissue(yellow, YELLOW, *issue)
    ]
    schema_drift = dict(
        passenger_count=pa.float64(), ratecodeid=pa.float64(), payment_type=pa.int32()
    )
    write_table(
        "yellow_reissued",
        reissued,
        YELLOW.issue_schema,
        airport_fee=None,
        **schema_drift,
    )

    reissued = [
        row
        | {
            "extra": (
                Decimal(str(row["extra"]))
                if row["extra"] in (5, 7.5, 8, 0.01)
                else None
            )
        }
        for row in generator.reissue(green, GREEN, date(2019, 3, 1), 1)
    ]
    schema_drift = dict.fromkeys(
        (GREEN.pickup, GREEN.dropoff), pa.timestamp("us", "UTC")
    )
    schema_drift |= dict(
        extra=pa.decimal128(12, 2), trip_type=pa.float64(), congestion_surcharge=None
    )
    write_table("green_reissued", reissued, GREEN.issue_schema, **schema_drift)

    write_table(
        "zone_lookup",
        [dict(zip(ZONE_SCHEMA.names, zone)) for zone in ZONES],
        ZONE_SCHEMA,
    )
    lines = [
        {"line_no": n, "line_text": text}
        for n, text in enumerate(ZONE_CSV_LINES, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(lines[::-1]), output_dir / "zone_csv.parquet")
