"""Generate a small dataset of schema-valid edge cases, with hot keys and many ties.

All data, including the deliberately corrupted text, is synthetic and exists only for the tests.
"""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cinderlake.schemas import SOURCE_FIELDS
from tests.helpers import supplied

NOON = datetime(2022, 7, 1, 12, tzinfo=timezone.utc)
FIRE_IDS = [*map(str, range(1, 120)), " 7", "07", "é", "\U0001f525", "～"]
UNIT_IDS = [f"U{number}" for number in range(40)]
DELIVERIES = [
    date(2021, 1, 1),
    date(2022, 6, 1),
    *(date(2023, 1, day) for day in (2, 3, 5, 7, 8, 10)),
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "x",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1,5",
    "1e999",
    "--1",
    ".",
    "١٢",
    "1 2",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b",
    " A B ",
    "cañón",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "t\tab",
    "two\nlines",
    "#\r",
    "🔥",
]
SHAPES = [
    *(
        None,
        "",
        " ",
        "POINT (1 2)",
        "POINT (-180 90.)",
        "POINT (1e1 +.5)",
        "POINT (181 0)",
        "point (1 2)",
        "POINT ()",
    ),
    *(
        "POINT (1  2)",
        "POINT (1 2) ",
        "POINT (1 2)\n",
        "POINT (1 2, 3 4)",
        "POINT (1 2 3)",
        "POLYGON (())",
    ),
    *(
        "POLYGON ((0 0, 1 0, 1 1, -0.0 0e0))",
        "POLYGON ((0 0, 1 0, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    ),
    *(
        "POLYGON ((0 0, 1 0, 1 91, 0 0))",
        "POLYGON ((0 0, 1 0,1 1, 2 2, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0",
    ),
]
PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        "12",
        '"text"',
        "{}",
        ' {"acres": 1e2} ',
        '{"acres":"12"}',
        '{"Acres":3}',
        '{"acres"',
    ),
    *(
        '{"acres":1} x',
        '{"acres":1}{"acres":2}',
        "{'acres':1}",
        '{"inner":{"acres":4}}',
        '{"acres":[1]}',
    ),
    *(
        '{"acres":-0.5,"latitude":40,"longitude":true}',
        '{"note":"a \\"b\\" \\\\","acres":7}',
        '{"resources":"none"}',
    ),
    '{"resources":[{"kind":"engine","quantity":2},{"kind":"engine","quantity":2},null,5,[],{"kind":7,"quantity":"2"}]}',
    '{"resources":[{"kind":"","quantity":2.0},{"quantity":2147483648},"{\\"kind\\":\\"x\\"}"],"acres":9}',
]


def write_dataset(output_dir: Path, empty: bool = False, seed: int = 0) -> str:
    """Write all input tables using the supplied dataset's schemas, and return the output directory."""
    random = Random(seed)
    for generate_rows in (
        *(
            fire_reports,
            upload_receipts,
            landing_files,
            fire_archive,
            incident_snapshots,
        ),
        *(incident_messages, storage_files, live_files, reporting_units, counties),
    ):
        schema = pq.read_schema(
            f"{supplied('sf0.001')}/{generate_rows.__name__}.parquet"
        )
        rows = (
            []
            if empty
            else [
                dict(zip(schema.names, row, strict=True))
                for row in generate_rows(random)
            ]
        )
        random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{generate_rows.__name__}.parquet",
        )
    return str(output_dir)


def fire_reports(random):
    def sample_with_noise(*values):
        return random.choice(MALFORMED_VALUES if random.random() < 0.07 else values)

    records = [
        [None] * len(SOURCE_FIELDS),
        [" "] * len(SOURCE_FIELDS),
        list(SOURCE_FIELDS),
    ]
    for _ in range(700):
        fields = {name: random.choice(EDGE_CASE_TEXTS) for name in SOURCE_FIELDS} | {
            "fod_id": "1" if random.random() < 0.45 else sample_with_noise(*FIRE_IDS),
            "fire_year": sample_with_noise(
                "2019",
                "2020",
                " 2020 ",
                "2021.9",
                "+2022",
                "\t2022\n",
                "1",
                "1582",
                "9999",
            ),
            "discovery_doy": sample_with_noise("1", "59", "60.", "280", "364", "365"),
            "cont_doy": sample_with_noise(None, "", "2", "61", "283", "365"),
            "discovery_date": sample_with_noise(
                "2458849.5", "2458850.49", "1721425.5", "1721425", "5373484.5", "1e15"
            ),
            "cont_date": sample_with_noise("2458849.5", "2458852.25", "2458900.5"),
            "discovery_time": sample_with_noise(
                "0000", "2359", "2400", "0960", "130", "1200\n"
            ),
            "latitude": sample_with_noise(
                "40.5", "40.50", "4.05e1", "-0.0", "0", "90", "91"
            ),
            "longitude": sample_with_noise("-120", " -120.0", "180", "-180.5"),
            "fire_size": sample_with_noise(
                "0",
                "-0",
                "-1",
                ".25",
                "0.26",
                "10",
                "99.9",
                "5000",
                str(random.random()),
            ),
            "fire_size_class": sample_with_noise("A", "B", " b ", "C", "G", "H"),
            "stat_cause_code": sample_with_noise(
                "1", "1.0", "5.9", "13.0", "2147483648"
            ),
            "nwcg_reporting_unit_id": sample_with_noise(" u1", *UNIT_IDS),
            "state": sample_with_noise("AA", " aa", "BB"),
            "fips_code": sample_with_noise("1", " 02", "003", "0010"),
            "shape": random.choice(SHAPES),
        }
        records.append(list(fields.values()))
    records += [
        [value or random.choice([None, ""]) for value in record]
        for record in random.choices(records, k=150)
    ]
    extraction_dates = [*DELIVERIES * 40, *(date(2020, 1, day) for day in range(1, 9))]
    return [
        (7 * n - 50, random.choice(extraction_dates), random.randrange(3), *record)
        for n, record in enumerate(records)
    ]


def upload_receipts(random):
    counts = [None, 0, 30, 35, 2**31 - 1]
    receipts = [
        (n, random.choice(DELIVERIES), random.randrange(4), random.choice(counts), NOON)
        for n in range(40)
    ]
    return receipts + receipts[:10]


def landing_files(random):
    header = "\t".join(SOURCE_FIELDS)
    headers = [
        *(
            header,
            header.upper(),
            "\t".join(reversed(SOURCE_FIELDS)),
            header + "\t",
            header + "\tshape",
        ),
        *(
            header + "\t Fuel_Type ",
            'fod_id\t"shape"\tFOD_ID\tZ\té\tz',
            "fuel_type",
            "\r",
        ),
    ]
    lines = [
        "",
        " \t ",
        "1",
        '"a\tb"\t""\t" c "',
        "\t".join(map(str, range(45))),
        "\t\tx\t",
        "a\rb\t   ",
        "\r",
    ]
    path_templates = ["2023-01-01/in/a {}.csv", "2023-01-02/in/é%20+{}", "a=b:c/in/{}"]
    path_templates += ["2023-01-01/hold/{}", "x/in/_{}", "x/in/.{}"]
    file_contents = ["", "", "\n", " \t\r\n ", header, header]
    for _ in range(60):
        file_lines = [
            random.choice(["", " \t"]),
            random.choice(headers),
            *random.choices(lines, k=random.randrange(5)),
        ]
        file_contents.append(
            random.choice(["\n", "\r\n"]).join(file_lines[random.randrange(2) :])
        )
    return [
        (
            f"raw/p/fires/{random.choice(path_templates).format(n)}",
            NOON + timedelta(hours=random.randrange(2)),
            text,
        )
        for n, text in enumerate(file_contents + file_contents[-3:] * 6)
    ]


def fire_archive(random):
    edge_case_coords = [
        *(
            (40.5, -120.0),
            (0.0, 0.0),
            (-0.0, 0.0),
            (None, -120.0),
            (-120.0, None),
            (None, None),
            (math.nan, 1.0),
        ),
        *(
            (math.inf, 1.0),
            (90.0, 10.0),
            (89.999, -170.0),
            (-90.0, 0.0),
            (52.0, 180.0),
            (52.001, -179.999),
        ),
    ]
    discovery_dates = [date(2017, 12, 31), date(2018, 1, 1), date(2018, 1, 2)]
    discovery_dates += [date(2019, 1, 1), date(2020, 2, 28), date(1969, 12, 30)]
    rows = []
    for _ in range(600):
        discovery_date = random.choice(discovery_dates)
        clustered_coords = (
            40.49 + random.random() / 10,
            -120.03 + random.random() / 10,
        )
        uniform_coords = (random.uniform(39, 43), random.uniform(-122, -118))
        coords = random.choice(
            [random.choice(edge_case_coords), clustered_coords, uniform_coords]
        )
        fire_id = random.choice(
            [random.choice(FIRE_IDS), str(random.randrange(1000, 9000))]
        )
        rows.append(
            (
                fire_id,
                discovery_date,
                discovery_date
                + timedelta(random.choice([0, 0, 0, 1, 2, 63, 64, 400, -1, -363])),
                *coords,
            )
        )
    return rows + rows[:30] + rows[:1] * 200


def incident_snapshots(random):
    merged_into = {n: n + 1 for n in range(1, 20)} | {
        21: 22,
        22: 23,
        23: 21,
        24: 21,
        25: 25,
        26: 999,
        27: 26,
        28: 1,
    }
    rows = []
    for incident_id in range(1, 40):
        for day in random.sample([1, 2, 3, 5, 6], random.randint(1, 5)):
            for revision in random.sample(range(4), random.randint(1, 2)):
                rows.append(
                    (
                        *(
                            incident_id,
                            date(2022, 7, day),
                            revision,
                            NOON + timedelta(hours=random.randrange(0, 30, 6)),
                        ),
                        random.choice([None, "U1"]),
                        random.choice([None, date(2022, 6, 30)]),
                        random.choice([None, None, date(2022, 7, 1), date(2021, 7, 2)]),
                        *(
                            random.choice([None, 40.0]),
                            -120.0,
                            random.choice([None, Decimal("1.50"), Decimal(2)]),
                        ),
                        *(random.choice([None, 50]), merged_into.get(incident_id)),
                        *(random.choice([None, "", "1", "2", "x1"]), None),
                    )
                )
    return rows + rows[:20]


def incident_messages(random):
    event_types = [
        None,
        "",
        "drill",
        "reported",
        " Reported",
        "dispatched",
        "DISPATCHED ",
    ]
    event_types += ["size_update", "contained", "heartbeat"]
    rows = []
    for n in range(900):
        base_time = random.choice(
            [NOON, NOON, NOON, datetime(1969, 12, 31, 12, tzinfo=timezone.utc)]
        )
        event_at = base_time + timedelta(
            hours=random.randrange(30), microseconds=random.choice([0, 0, 1, -1])
        )
        rows.append(
            (
                n - 9,
                NOON + timedelta(hours=random.randrange(0, 96, 12)),
                random.choice([None, *[event_at] * 9]),
                random.choice(
                    [None, 1, 1, 1, random.randrange(45), random.randrange(45)]
                ),
                random.choice(
                    [None, "", " ", "U1", "U1", "u1", random.choice(UNIT_IDS)]
                ),
                *(random.choice(event_types), random.choice(PAYLOADS)),
            )
        )
    return rows + rows[:50] + rows[:1] * 100


def storage_files(random):
    cutoff = datetime(2023, 1, 4, tzinfo=timezone.utc)
    paths = [f"t/{n}" for n in range(60)] + [
        "_t/a",
        "t/.a.crc",
        "t/_log/a",
        "t/a_b.c",
        "T/1",
    ]
    return [
        (
            *(path, random.choice("ab"), random.choice([None, "", "2022-01-01"])),
            *(
                random.choice([0, 0, 2**30 - 1, 2**30, 1]),
                cutoff + timedelta(microseconds=random.randint(-1, 1)),
            ),
        )
        for path in paths
    ]


def live_files(random):
    return [(f"t/{random.randrange(70)}", NOON) for _ in range(70)]


def reporting_units(random):
    parent_ids = {f"U{n}": f"U{n + 1}" for n in range(20)} | {
        "U20": "U17",
        "U25": "U25",
        "U26": "gone",
        "U27": "u1",
    }
    unit_coords = [
        (None, None),
        (math.nan, 0.0),
        (95.0, 0.0),
        (41.0, -120.0),
        (41.0, -120.0),
        (52.0, 179.9),
        (88.0, 100.0),
    ]
    unit_coords += [
        (random.uniform(39, 43), random.uniform(-122, -118)) for _ in UNIT_IDS
    ]
    return [
        (
            unit_id,
            parent_ids.get(unit_id),
            random.choice(EDGE_CASE_TEXTS),
            None,
            random.choice([None, "X", "Y"]),
            "AA",
            *coords,
        )
        for unit_id, coords in zip(UNIT_IDS, unit_coords)
    ]


def counties(random):
    polygons = [
        [
            (39.1, -121.9),
            (39.1, -118.1),
            (42.9, -118.1),
            (40.1, -120.1),
            (42.9, -121.9),
        ],
        [
            (40.2, -121.0),
            (40.2, -119.0),
            (42.0, -119.0),
            (42.0, -121.0),
            (40.2, -121.0),
        ],
        [(39.0, -122.0), (43.0, -118.0), (39.0, -118.0), (43.0, -122.0)],
        [(-1.0, -1.0), (-1.0, 1.0), (2.0, 0.1)],
        [(-5.0, -5.0), (-5.0, 5.0), (5.0, 0.0), None],
        [(-5.0, -5.0), (-5.0, 5.0), (5.0, 0.0), (None, 1.0)],
        [(-5.0, -5.0), (-5.0, 5.0), (95.0, 0.0)],
        [(39.0, -122.0), (43.0, -118.0)],
        [],
        None,
    ]
    keys = [
        (state, fips_code)
        for state in ("BB", "AA")
        for fips_code in ("003", "002", "001", "0010", "x")
    ]
    return [
        (
            *key,
            random.choice(EDGE_CASE_TEXTS),
            random.choice([None, 0, -1, 7]),
            random.choice([None, 0, 900]),
            polygon,
        )
        for key, polygon in zip(keys, polygons)
    ]
