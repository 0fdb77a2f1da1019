"""Small raw test tables. All values, including malformed and truncated ones, are synthetic."""

import csv
import io
import json
import math
import random
import unicodedata
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeprep.defaults import DEPARTMENT
from lakeprep.sources.raw import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct<type:string,coordinates:array<double>>": pa.struct(
        {"type": pa.string(), "coordinates": pa.list_(pa.float64())}
    ),
}

IDS = [None, 0, -1, 2**31, -(2**63), 2**63 - 1]
DEPARTMENTS = [DEPARTMENT] * 5 + [
    "NARIÑO",
    "NARIÑO",
    "narino",
    f" {DEPARTMENT}",
    "a/b=%",
    "",
    None,
]
TOWNS = ["CALI", "CALI", "TULUÁ", "SAN JOSÉ", "BUGA", "Cali", "X", "", None]
CITIES = [
    *TOWNS,
    *(
        "tulua",
        unicodedata.normalize("NFD", "TULUÁ"),
        "TULUÃ\x81",
        " SAN  JOSE ",
        "CALLI",
        "BUAG",
    ),
    *("   ", "📡CALI", "NOWHERE"),
]
PRODUCTS = [
    "FIBRA",
    "FIBRA",
    "fibra",
    "TV",
    "ÑU",
    "📡",
    "\uff21",
    "NO_ESPECIFICA",
    "",
    None,
]
SERIALS = [
    *("12", " 12 ", "012", "12.7", "-12.7", "+5", "5.", ".5", "-.5", ".", "1e2", "NaN"),
    *("\t7", "\uff17"),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9" * 50,
        "0" * 50 + "3",
        "1,5",
        "",
        " ",
        None,
    ),
]
DATES = [
    *(
        "2021-03-05",
        "2021-3-5",
        " 2022-12-31 ",
        "2023-06-30 23:59:59",
        "2024-03-10T02:30:00",
    ),
    *(
        "5/3/2021",
        "03/06/2021 ",
        "29/2/2024",
        "2024-08-31",
        "2024-11-30",
        "2025-02-28",
        "2025-3-1",
    ),
    *(
        "1900-01-01",
        "9999-12-31",
        "1582-10-10",
        "0001-01-01",
        "0000-01-01",
        "29/2/2023",
        "5/3/21",
    ),
    *("2021-13-01", "2021-03-05 24:00:00", "2021-03-05 junk", "2021-03-05\n"),
    *("2021", "", None, None),
]
COORDINATES = [
    *(
        "3.40",
        "3.45",
        " 3.5 ",
        "3.6",
        "35e-1",
        "+3.",
        "-90",
        "90",
        "179.95",
        "-179.95",
        "181",
    ),
    *("3,45", "NaN", "Infinity", "1e999", "3d", "", None),
]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf, None]
AMOUNTS = [12.5, 12.5, 7.25, 30.0, 0.0, -0.0, -12.5, 500.0, 500.5, *NON_FINITE_VALUES]
NOTES = [
    None,
    None,
    "",
    "NA",
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "a\\b\\",
    "📡" * 9000,
]
ARRIVAL_TIMESTAMPS = [
    datetime(2021, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
]
PICKUP_TIMESTAMPS = [
    *(datetime(2025, 1, day, 23, 30) for day in (4, 5, 9, 10, 12, 13, 25, 31)),
    *(datetime(2025, 1, 5), datetime(2025, 3, 9, 1, 50), datetime(2025, 3, 9, 2, 30)),
    *(datetime(1969, 12, 31, 23, 30), None),
]
HEADER = [
    *(" id orden ", "Id Cliente", "Departamento", "Ciudad", "Producto", "Serial"),
    *("Fecha Instalacion", "Fecha Terminacion ", "Observaciones"),
]


def write_table(
    data_dir: Path, table: str, rows: Iterable[Mapping], part: str | None = None
) -> str:
    """Write a raw table, or one part file if ``part`` is given. Omitted columns are null."""
    ddl_tokens = SCHEMAS[table].split()
    types = (_ARROW_TYPES[token.rstrip(",")] for token in ddl_tokens[1::2])
    schema = pa.schema(zip(ddl_tokens[::2], types, strict=True))
    path = data_dir / f"{table}.parquet"
    if part is not None:
        path /= f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    for table, rows in generate_edge_case_rows(seed).items():
        write_table(data_dir, table, rows)
    return str(data_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate random edge-case rows, using low-cardinality keys to force ties and duplicates."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 4)

    def generate_responses(id_column: str, bodies: list[str | None]) -> list[dict]:
        bodies = bodies + rng.choices(bodies, k=15)
        return [
            {
                id_column: response_id,
                "fetched_at": rng.choice(ARRIVAL_TIMESTAMPS)
                + timedelta(hours=rng.randrange(3)),
                "http_status": rng.choice([200] * 9 + [500]),
                "body": body,
            }
            for response_id, body in zip(
                rng.sample(range(-5, 500), len(bodies)), bodies, strict=True
            )
        ]

    edge_case_files = [
        None,
        "",
        "\ufeff",
        "\r\n\n",
        '""',
        " ",
        "Only,Header",
        "\ufeff\n\nSerial\n\n7",
    ]
    edge_case_pages = [
        None,
        "",
        "[]",
        "[{}]",
        "null",
        '{"cod_mpio":"00001"}',
        "[1]",
        "[null]",
        "[[]]",
    ]
    edge_case_pages += [
        '[{"cod_mpio":"00001"},',
        '[{"cod_mpio":"00001"}] x',
        '[{"cod_mpio":"00001"},2]',
    ]
    files = [_generate_csv_body(rng) for _ in range(50)] + edge_case_files
    pages = [_generate_json_body(rng) for _ in range(50)] + edge_case_pages
    return {
        "installations": add_duplicates(
            [_generate_installation(rng) for _ in range(900)]
        ),
        "municipalities": [
            _generate_town(rng) | {"cod_mpio": f"{code:05}"} for code in range(60)
        ],
        "installation_files": generate_responses("file_id", files),
        "municipality_pages": generate_responses("page_id", pages),
        "taxi_trips": add_duplicates([_generate_trip(rng) for _ in range(900)]),
        "sales_raw": add_duplicates([_generate_sale(rng) for _ in range(900)]),
    }


def _generate_installation(rng: random.Random) -> dict:
    return {
        "id_orden": rng.choice([*IDS, *range(400)]),
        "id_cliente": rng.choice([*IDS, *range(25)]),
        "departamento": rng.choice(DEPARTMENTS),
        "ciudad": rng.choice(CITIES),
        "producto": rng.choice(PRODUCTS),
        "serial": rng.choice(SERIALS),
        "fecha_instalacion": rng.choice(DATES),
        "fecha_terminacion": rng.choice(DATES),
        "observaciones": rng.choice(NOTES),
        "recibido_en": rng.choice(ARRIVAL_TIMESTAMPS),
    }


def _generate_town(rng: random.Random) -> dict:
    points = [
        {"type": "Point", "coordinates": [-76.5, 3.0]},
        {"type": None, "coordinates": [1.0]},
    ]
    return {
        "cod_mpio": rng.choice([None, *(f"{code:05}" for code in range(45, 75))]),
        "nom_mpio": rng.choice(TOWNS),
        "cod_dpto": rng.choice(["07", None]),
        "nom_dpto": rng.choice(DEPARTMENTS),
        "tipo": rng.choice(["Municipio", None]),
        "latitud": rng.choice(COORDINATES),
        "longitud": rng.choice(COORDINATES),
        "geo_municipio": rng.choice([*points, None]),
    }


def _generate_csv_body(rng: random.Random) -> str:
    columns = list(enumerate(HEADER))
    extra_columns = [
        (5, "No.  año"),
        (0, "ID_ORDEN"),
        (3, "Ciudad"),
        (1, "Piso"),
        (4, 'a,"b"'),
    ]
    columns = rng.sample(columns, rng.choice([8, 9, 9])) + rng.sample(
        extra_columns, rng.choice([0, 1])
    )
    buffer = io.StringIO(newline="")
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(name for _, name in columns)
    for _ in range(rng.randrange(15)):
        values = list(_generate_installation(rng).values())
        values[0] = rng.choice(
            [values[0]] * 5 + [" 7 ", "+7", "7.0", "seven", 2**63, "#N/A N/A"]
        )
        fields = [values[source_index] for source_index, _ in columns]
        writer.writerow(rng.choice([fields] * 7 + [fields[:4], [*fields, ""], []]))
    body = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    return rng.choice([body, body.rstrip("\r\n")])


def _generate_json_body(rng: random.Random) -> str:
    records = []
    for _ in range(rng.randrange(1, 12)):
        town = _generate_town(rng) | rng.choice(
            [{}, {"altitud": "995"}, {"Tipo": "", "año": None}]
        )
        if rng.random() < 0.5:
            town |= {"nom_mpio": "CALI", "latitud": None, "longitud": "3.4"}
        records.append(
            {key: value for key, value in town.items() if rng.random() < 0.93}
        )
    return json.dumps(
        records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _generate_trip(rng: random.Random) -> dict:
    pickup = rng.choice(PICKUP_TIMESTAMPS)
    seconds = rng.choice([600, 600.25, 600.5, 601, 1800, 86400, 0, -60, None])
    return {
        "vendorid": rng.choice([1, 2, None]),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            None
            if seconds is None
            else (pickup or PICKUP_TIMESTAMPS[0]) + timedelta(seconds=seconds)
        ),
        "passenger_count": rng.choice([1, *IDS]),
        "trip_distance": rng.choice(AMOUNTS),
        "ratecodeid": rng.choice([1, 2, None]),
        "store_and_fwd_flag": rng.choice(["Y", "N", "y", None]),
        "pulocationid": rng.choice([*IDS, 1, 1, 1, 2]),
        "dolocationid": rng.choice([*IDS, *range(1, 9)]),
        "payment_type": rng.choice([1, 2, None]),
        "fare_amount": rng.choice(AMOUNTS),
        "tip_amount": rng.choice(AMOUNTS),
        "total_amount": rng.choice(AMOUNTS),
        "airport_fee": rng.choice([1.75, None]),
        "cbd_congestion_fee": rng.choice([0.75, None]),
    }


def _generate_sale(rng: random.Random) -> dict:
    valid_dates = ["2024-02-29", "2024-02-01", "2025-01-31", "2025-06-01", "0001-01-01"]
    return {
        "order_id": rng.choice([*IDS, *range(20)]),
        "customer_id": rng.choice([*IDS, *range(30)]),
        "product": rng.choice(PRODUCTS),
        "quantity": rng.choice([*IDS, 1, 1, 1, 2, 2, 3, -2, 2**31 - 1, -(2**31)]),
        "price": rng.choice(AMOUNTS),
        "order_date": rng.choice(
            [*valid_dates * 3, "2023-02-29", "2024-2-1", " 2024-02-01", "", None]
        ),
    }
