"""Small tables of edge-case values. All names are fictional, and all malformed data is intentional."""

import csv
import io
from datetime import timedelta
from random import Random

from registry_mart.schemas import BATTERY, CSV_HEADERS, PLUG_IN
from tests.support.tables import utc_timestamp, delivery

MISSING_VALUES = [None, ""]

# Maps each column to (typical values, edge-case values). An edge case is chosen with probability 1/6.
VEHICLE_COLUMN_VALUES = {
    "vin_prefix": (["VIN1", "VIN2", "VIN3"], [*MISSING_VALUES, " ", "vin1", "VIN4"]),
    "county": (
        ["Elm", "Fir", "Yew"],
        [*MISSING_VALUES, " ", "elm", 'Say "Ah"', "back\\slash"],
    ),
    "city": (
        ["Oakton", "Pine Bay", "Ash"],
        [
            *MISSING_VALUES,
            " ",
            "OAKTON",
            " Pine  Bay ",
            "Añil, Upper",
            "two\nlines",
            "cr\r\nlf",
            "#1",
            "12345",
            "ﬁ",
            "😀",
        ],
    ),
    "state": (
        ["AA", "AA", "BB", "CC"],
        [*MISSING_VALUES, " ", "01", "aa", "N/A", "a=b%20", "DD"],
    ),
    "model_year": (
        ["2018", "2019", "2020"],
        [*MISSING_VALUES, "2019.0", "19", "2016", "0000", "٢٠٢٠", "2020\n"],
    ),
    "make": (["ACME", "Acme", "ÉCLAT"], [*MISSING_VALUES, "ACME ", "ACNE", "ZED"]),
    "model": (
        ["BOLT", "ARC", "ION S"],
        [
            *MISSING_VALUES,
            " ",
            "BLOT",
            "BOLT 😀",
            "A",
            "ION",
            "BOLT, " + "long remark " * 200,
        ],
    ),
    "electric_vehicle_type": (
        [BATTERY, PLUG_IN],
        [*MISSING_VALUES, "Unknown", BATTERY.lower()],
    ),
}
DETAIL_COLUMN_VALUES = {
    "postal_code": (
        ["10001", "10002", None],
        [*MISSING_VALUES, "1000", "10001-1234", "12345", "10003\n"],
    ),
    "electric_range": (
        ["200", "210", "30"],
        [*MISSING_VALUES, "0", "-1", "2100", "007", "999999999", "1234567890", "n/a"],
    ),
    "base_price": (
        ["0", "41000", "52000"],
        [*MISSING_VALUES, "$41,250", " 12 ", "+5", "1e3", "999999999"],
    ),
    "electric_utility": (
        ["North", "North|South"],
        [*MISSING_VALUES, "|", " North || North |north", " "],
    ),
}
EDGE_CASE_POINTS = [
    *MISSING_VALUES,
    "POINT (0 0)",
    "POINT (-0.0 -0.001)",
    "POINT (0.29 0.57)",
    "POINT (180 90)",
    "POINT (-180 -90)",
    "POINT (179.99 10)",
    "POINT (-179.99 10)",
    "POINT (180.1 0)",
    "POINT (40 -100)",
    "POINT (1e1 2)",
    "POINT(1 2)",
    "POINT (1 2)\n",
    "POINT EMPTY",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    utc_timestamp("2020-07-01"),
    utc_timestamp("2020-12-01"),
    utc_timestamp("2020-06-30 23:59:59.999999"),
    utc_timestamp("2017-02-28"),
]
SPEC_COLUMN_VALUES = {
    "model": (["Bolt", "Arc", "Ion S"], [*MISSING_VALUES, "BOLT", "Bold", "Unsold"]),
    "model_year": (["2018", "2020"], [*MISSING_VALUES, "2019.0", "2021"]),
    "manufacturer": (["Acme", "Éclat"], [*MISSING_VALUES, "ACME"]),
    "transmission_type": (["Auto"], MISSING_VALUES),
    "engine_type": (["SI", None], ["", " "]),
    "engine_size": (["2.0L"], MISSING_VALUES),
    "category": (["Sedan", "SUV"], [*MISSING_VALUES, 'Van, "large"\nor small']),
    "fuel": (["Electric"], [*MISSING_VALUES, "electric"]),
}

POPULATION_ROWS = [
    ("Alder", "3000", "40", "-100"),
    ("Alder", "3000", "40", "-100"),
    ("Birch", " 500 ", "40.1", "-99.9"),
    ("Birch", "+700", None, "-99"),
    ("Cedar", "20,123", "10", "179"),
    ("DOGWOOD", "30", "-89", "0"),
    ("Elder", "12.7", "40", "-100"),
    ("Fig", "99999999999999999999", "91", "0"),
    (None, "50", "0", "0"),
    ("", None, "1", "1"),
]
STATE_CODE_ROWS = [
    ("Alder", "Ald.", "AA"),
    ("Alder", "Al.", "AA"),
    ("Birch", None, "BB"),
    ("Birch", None, "01"),
    ("Cedar", "Ced.", "CC"),
    ("Dogwood", "Dog.", "DD"),
    ("Elder", "Eld.", None),
    ("Fig", "Fig", ""),
    (None, None, "NN"),
    ("", "", "EE"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all raw tables, including a skewed vehicle ID, a heavily duplicated record and timestamp ties."""
    rng = Random(seed)

    def pick(typical: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 1 / 6 else typical)

    def pick_values(columns: dict) -> dict:
        return {name: pick(*choices) for name, choices in columns.items()}

    def random_timestamp():
        return utc_timestamp("2019-10-01") + timedelta(days=rng.randrange(0, 460, 5))

    def random_received_at(event_time):
        return (event_time or random_timestamp()) + timedelta(
            hours=pick([1, 30], [-2, 0, 168, 169, 2000])
        )

    def random_vehicle_id() -> int:
        return pick([rng.randrange(200)], [7, 7, -5])

    def generate_registration(record_id: int) -> dict:
        event_time = pick([random_timestamp()], EDGE_CASE_TIMESTAMPS)
        point = f"POINT ({rng.gauss(-100, 0.05):.3f} {rng.gauss(40, 0.05):.3f})"
        attributes = {
            **pick_values(VEHICLE_COLUMN_VALUES | DETAIL_COLUMN_VALUES),
            "vehicle_location": pick([point], EDGE_CASE_POINTS),
        }
        timestamps = {
            "registered_at": event_time,
            "received_at": random_received_at(event_time),
        }
        return {
            "record_id": record_id,
            "vehicle_id": random_vehicle_id(),
            **attributes,
            **timestamps,
        }

    def generate_update(update_id: int) -> dict:
        event_time = pick([random_timestamp()], EDGE_CASE_TIMESTAMPS[1:])
        change_kind = pick(["add", "change", "remove"], ["", "REMOVE"])
        timestamps = {
            "changed_at": event_time,
            "received_at": random_received_at(event_time),
        }
        return {
            "update_id": update_id,
            "vehicle_id": random_vehicle_id(),
            "change_kind": change_kind,
            **pick_values(VEHICLE_COLUMN_VALUES),
            **timestamps,
        }

    def generate_csv() -> str:
        columns = rng.sample(list(VEHICLE_COLUMN_VALUES), pick([8], [1, 6]))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
        )
        writer.writerow(
            [
                pick([str], [str.upper])(CSV_HEADERS["registrations"][name])
                for name in columns
            ]
        )
        for _ in range(rng.randrange(8)):
            fields = [
                " ".join((pick(*VEHICLE_COLUMN_VALUES[name]) or "").splitlines())
                for name in columns
            ]
            writer.writerow(pick([fields], [fields[:3], [*fields, "surplus"]]))
        return buffer.getvalue()

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, 20) + rows[:1] * 40
        return rng.sample(rows, len(rows))

    contents = [generate_csv() for _ in range(25)]
    contents += [
        *contents[:3],
        None,
        "",
        "",
        "\r\n\n",
        "\nState,state,Make,Model,Model Year\nAA,BB,A,B,1",
    ]
    return {
        "registrations": with_duplicates(
            [generate_registration(record_id) for record_id in range(-3, 600)]
        ),
        "registration_updates": with_duplicates(
            [generate_update(update_id) for update_id in range(250)]
        ),
        "registration_files": [
            delivery(n, text, f"2020-{n * 7 % 12 + 1:02}-01")
            for n, text in enumerate(contents)
        ],
        "vehicle_specs": [
            {
                "spec_id": spec_id,
                **pick_values(SPEC_COLUMN_VALUES),
                "listed_at": pick([random_timestamp()], EDGE_CASE_TIMESTAMPS),
            }
            for spec_id in range(30)
        ],
        "state_population": [
            dict(zip(("state_name", "popestimate2019", "lat", "lon"), row))
            for row in POPULATION_ROWS
        ],
        "state_codes": [
            dict(zip(("state_name", "abbrev", "code"), row)) for row in STATE_CODE_ROWS
        ],
    }
