"""Test datasets. All aircraft, reports and malformed inputs are synthetic."""

import random
from datetime import timedelta
from math import inf, nan

from tailwatch.models.tree import Node
from tests.support import parse_timestamp, parse_date

MAINTENANCE_MESSAGE = (
    "Unscheduled maintenance predicted in the next 7 days for that flight."
)
NO_MAINTENANCE_MESSAGE = "No maintenance predicted in the next 7 days for that flight."


def make_sensor_file(*readings: tuple[str, object]) -> str:
    """Return the CSV content of a sensor file with the given (timestamp, value) readings."""
    return "ts;channel;value\n" + "".join(
        f"{ts};NAV1;{value}\n" for ts, value in readings
    )


def make_leaf(node_no: int, weight_0: float, weight_1: float) -> Node:
    return Node(node_no, None, None, None, None, float(weight_0), float(weight_1))


def make_model_row(model_id: int, saved_at: str, nodes: list[Node]) -> tuple:
    return (
        model_id,
        parse_timestamp(saved_at),
        4,
        14,
        [node._asdict() for node in nodes],
    )


# Decision stump that predicts maintenance when the sensor mean exceeds 40.
STUMP = [Node(0, 0, 40.0, 1, 2, 4.0, 4.0), make_leaf(1, 3, 1), make_leaf(2, 1, 3)]

_GOLDEN_FILES = {
    "f01-XY-AAA.csv": make_sensor_file(
        ("2024-02-23 08:00:00", 10), ("2024-02-23 08:05:00", 20)
    ),
    "f02-XY-AAA.csv": make_sensor_file(
        ("2024-02-23 23:55:00", 60), ("2024-02-24 00:05:00", 40)
    ),
    "f03-XY-AAA.csv": make_sensor_file(("2024-02-29 09:00:00", 50)),
    "f04-XY-AAA.csv": make_sensor_file(("2024-03-01 09:00:00", 70)),
    "f05-XY-AAA.csv": make_sensor_file(("2024-03-02 09:00:00", 80)),
    "f06-XY-BBB.csv": make_sensor_file(("2024-02-27 09:00:00", 5)),
    "f07-XY-BBB.csv": make_sensor_file(("2024-02-28 09:00:00", 7)),
    "f08-XY-CCC.csv": make_sensor_file(("2024-03-01 09:00:00", 9)),
}
_GOLDEN_ARRIVAL_TIME = parse_timestamp("2024-03-03 02:00")

GOLDEN_TABLES = {
    "sensor_files": [
        (f"archive/{name}", 1, _GOLDEN_ARRIVAL_TIME, text)
        for name, text in _GOLDEN_FILES.items()
    ],
    "aircraft_utilization": [
        (parse_date("2024-02-23"), "XY-AAA", 4.5, 2, 0, _GOLDEN_ARRIVAL_TIME),
        (parse_date("2024-02-24"), "XY-AAA", 1.0, 1, 15, _GOLDEN_ARRIVAL_TIME),
        (parse_date("2024-02-29"), "XY-AAA", 2.5, 1, 0, _GOLDEN_ARRIVAL_TIME),
        (parse_date("2024-03-01"), "XY-AAA", 2.0, 1, 90, _GOLDEN_ARRIVAL_TIME),
        (parse_date("2024-03-02"), "XY-AAA", 3.0, 1, 0, _GOLDEN_ARRIVAL_TIME),
        (parse_date("2024-02-27"), "XY-BBB", 6.0, 1, 5, _GOLDEN_ARRIVAL_TIME),
        (parse_date("2024-03-01"), "XY-BBB", 0.0, 0, 0, _GOLDEN_ARRIVAL_TIME),
        (parse_date("2024-03-01"), "XY-CCC", 1.5, 1, 30, _GOLDEN_ARRIVAL_TIME),
    ],
    "operation_interruptions": [
        (
            1,
            "XY-AAA",
            parse_timestamp("2024-03-01 00:00:00"),
            "3453",
            _GOLDEN_ARRIVAL_TIME,
        ),
        (
            2,
            "XY-AAA",
            parse_timestamp("2024-03-01 23:59:59.999999"),
            "3453",
            _GOLDEN_ARRIVAL_TIME,
        ),
        (
            3,
            "XY-BBB",
            parse_timestamp("2024-03-01 12:00:00"),
            "3453",
            _GOLDEN_ARRIVAL_TIME,
        ),
        (
            4,
            "XY-CCC",
            parse_timestamp("2024-03-01 12:00:00"),
            "2100",
            _GOLDEN_ARRIVAL_TIME,
        ),
    ],
    "scoring_requests": [
        (1, "XY-AAA", "2024-02-24", _GOLDEN_ARRIVAL_TIME),
        (2, " XY-AAA ", "2024-3-1", _GOLDEN_ARRIVAL_TIME),
        (2, " XY-AAA ", "2024-3-1", _GOLDEN_ARRIVAL_TIME),
        (3, "XY-BBB", "2024-02-28", _GOLDEN_ARRIVAL_TIME),
        (4, "XY-BBB", "2024-03-01", _GOLDEN_ARRIVAL_TIME),
        (5, "XY-ZZZ", "2024-03-01", _GOLDEN_ARRIVAL_TIME),
        (6, "XY-AAA", "2024-02-30", _GOLDEN_ARRIVAL_TIME),
    ],
    "tree_models": [make_model_row(1, "2023-01-01", STUMP)],
}


def make_separable_rows() -> list[tuple]:
    """Return 2,000 labelled rows, positive if and only if sensor mean and delay are both high."""
    rows = []
    for i in range(2000):
        sensor_mean = 10.0 * (i % 10)
        delay = 10.0 * (i // 10 % 10)
        key = parse_date("2024-01-01") + timedelta(i % 100), f"AC-{i // 100}"
        rows.append(
            (
                *key,
                sensor_mean,
                i % 7,
                i % 3,
                delay,
                float(sensor_mean >= 70 and delay >= 50),
            )
        )
    return rows


# Synthetic file names, dates and values that are deliberately unusual or malformed.
EDGE_CASE_FILE_NAMES = [
    "plain.csv",
    "a-b/plain.csv",
    "f-XY-.csv",
    "f-XY--AAA.csv",
    "-AAA.csv",
    "XY-AAA.csv",
    "f-XY-AAA.CSV",
    "f-XY-AAA.csv.tmp",
    "f-XY-AAA.csv\n",
    "f-XY-AAA.csv/",
    "f-XY-AAA.csv.csv",
    "f-xy-aaa.csv",
    "f-X Y-A+%41.csv",
    "f-X:Y-[A]*.csv",
    "f-_Ñ-.é.csv",
    "",
]
EDGE_CASE_DATES = [
    "2024-2-9",
    "2024-02-29 25:61",
    "2023-02-29",
    "2024-13-01",
    "2024-02",
    "2024-02-20T10:00:00",
    "20/02/2024",
    " 2024-02-20",
    "\t2024-02-20",
    "+2024-02-20",
    "02024-02-20",
    "2024-002-20",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "２０２４-02-20",
    "",
]
EDGE_CASE_VALUES = [
    " 57.5 ",
    "+.5",
    "5.",
    "-8.25",
    "-0",
    "6.2E+01",
    "1e9",
    "1e999",
    "1e-999",
    "1e",
    ".",
    "",
    "NaN",
    "Infinity",
    "ERR",
    "65,3",
    '"59"',
    "1.5f",
    "0x1p3",
    "1_000",
    "\t5",
    "5\r",
    "٥",
    "61;extra;;",
]


def make_deep_tree(depth: int) -> list[Node]:
    """Build a chain of splits on sensor mean and delay, with node numbers out of order."""
    nodes = [make_leaf(-depth, 1, 2)]
    for level in range(depth):
        split = (3, level - 20.0) if level % 5 == 4 else (0, 40.0 + level * 30 / depth)
        nodes.append(Node(-level, *split, level + 1, -level - 1, 1.0, 1.0))
        nodes.append(make_leaf(level + 1, 1 + level % 3, level % 4))
    return nodes


def make_edge_case_models() -> list[tuple]:
    """Return model rows. Model 7, the latest, has an unreachable leaf and tied weights and probabilities."""
    latest_nodes = [
        Node(0, 0, 55.0, 1, 2, 9.0, 9.0),
        Node(1, 3, 0.0, 3, 4, 5.0, 2.0),
        Node(2, 2, 2.0, 5, 6, 4.0, 7.0),
        Node(3, 0, 60.0, 7, 8, 3.0, 0.0),
        make_leaf(4, 2, 2),
        make_leaf(5, 1, 3),
        make_leaf(6, 2, 6),
        make_leaf(7, 3, 0),
        make_leaf(8, 0, 1),
    ]
    return [
        make_model_row(9, "2023-01-01", STUMP),
        make_model_row(7, "2023-06-01", latest_nodes),
        make_model_row(3, "2023-06-01", [make_leaf(0, 1, 2)]),
        make_model_row(-1, "2023-03-01", make_deep_tree(60)),
    ]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all six tables for a few aircraft around a leap day, with one aircraft-day as a hot key."""
    rng = random.Random(seed)
    registrations = ["XY-AAA", "XY-AAA", "XY-BBB", "xy-aaa", "XY-Ñ"]

    def sample_timestamp():
        offset = rng.choice([timedelta(0), timedelta(hours=12), timedelta(1, 0, -1)])
        return parse_timestamp("2024-02-05") + timedelta(rng.randrange(45)) + offset

    def sample_event():
        is_hot_key = rng.random() < 0.25
        return (
            ("XY-BBB", parse_timestamp("2024-02-27 12:00"))
            if is_hot_key
            else (rng.choice(registrations), sample_timestamp())
        )

    def sample_arrival_time(event_time):
        return event_time + timedelta(
            rng.choice([-1, 0, 0, 1, 1, 2, 3, 12]), rng.choice([0, 0, 1, 61])
        )

    files = []
    for n in range(170):
        registration, start = sample_event()
        timestamps = [start + timedelta(minutes=i) for i in range(rng.randrange(1, 5))]
        text = make_sensor_file(
            *[(ts, rng.choice([45, 55, 55, 61.25, 70.5])) for ts in timestamps]
        )
        name, arrived_at = (
            f"f{n}-{start:%Y%m%d}-{registration}.csv",
            sample_arrival_time(start),
        )
        files.append((f"a/{name}", rng.choice([1, 2, None]), arrived_at, text))
        for folder in rng.choice([[], [], [], ["b/c"], ["B", "resent"]]):
            resent_texts = [
                text,
                text,
                None,
                "",
                text.replace("\n", "\r\n"),
                make_sensor_file((sample_timestamp(), 99)),
            ]
            resent_at = rng.choice([arrived_at, sample_arrival_time(arrived_at)])
            files.append((f"{folder}/{name}", 1, resent_at, rng.choice(resent_texts)))
    files += [
        (name, 3, sample_timestamp(), make_sensor_file(("2024-02-20", 50)))
        for name in EDGE_CASE_FILE_NAMES
    ]
    malformed_texts = [
        make_sensor_file(*[(text, 52) for text in EDGE_CASE_DATES]),
        make_sensor_file(
            *[("2024-01-21 10:00", text) for text in EDGE_CASE_VALUES]
        ).replace("\n", "\r\n"),
        "\ufeffheader\n\n  \n\r\n2024-02-22;x\nts;channel;value\n2024-02-22;a\rb;7\r",
        'header\n2024-02-22;"a;5\n2024-02-22;";"',
        "2024-02-22;first line;1000",
        "\n2024-02-23;;8",
    ]
    files += [
        (f"odd{i}-XY-AAA.csv", 4, sample_timestamp(), text)
        for i, text in enumerate(malformed_texts)
    ]
    files.append(("silent-XY-AAA.csv", 5, sample_timestamp(), None))

    utilization = []
    for _ in range(330):
        registration, event_time = sample_event()
        hours = rng.choice([0.0, -0.0, 1.5, 1.5, 4.0, 4.0, 30.0, -2.0, None, nan, inf])
        counters = rng.choice([0, 1, 2, 2, 3, 3, None]), rng.choice(
            [0, 0, -5, 20, 20, None]
        )
        loaded_at = sample_arrival_time(event_time).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        row = (
            event_time.date(),
            rng.choice([registration] * 9 + [f"{registration} "]),
            hours,
            *counters,
            loaded_at,
        )
        utilization += [row] * rng.choice([1, 1, 1, 2])

    interruptions = []
    for n in range(90):
        registration, event_time = sample_event()
        code = rng.choice(["3453"] * 5 + ["2100", "2100", "3453 ", "03453", "", None])
        raw_registration = rng.choice([registration] * 8 + ["XY-ZZZ", None])
        raw_time = rng.choice([event_time] * 9 + [None])
        interruptions.append(
            (
                3 * n - 20,
                raw_registration,
                raw_time,
                code,
                sample_arrival_time(event_time),
            )
        )
    interruptions.append(
        (2**62, "XY-AAA", parse_timestamp("1582-10-12"), "3453", sample_timestamp())
    )

    requests = []
    for n in range(150):
        registration, event_time = sample_event()
        raw_registration = rng.choice(
            [registration] * 8 + [f" {registration}  ", f"{registration}\t", "", None]
        )
        raw_time = rng.choice(
            [f"{event_time:%Y-%m-%d}"] * 7 + [f" {event_time:%Y-%m-%d} ", None]
        )
        requests += [
            (n, raw_registration, raw_time, sample_arrival_time(event_time))
        ] * rng.choice([1, 1, 1, 3])
    requests += [
        (-i, "XY-AAA", text, sample_timestamp())
        for i, text in enumerate(EDGE_CASE_DATES, 1)
    ]

    labeled_days = []
    for _ in range(400):
        registration, event_time = sample_event()
        sensor_mean = rng.choice([rng.gauss(55, 8)] * 9 + [55.0, 40.0, None, nan, -inf])
        label = float((sensor_mean or 0) + rng.gauss(0, 6) > 60)
        kpis = (
            rng.choice([0.0, -0.0, 2.5, 7.0]),
            rng.randrange(4),
            rng.choice([0, 0, 0, -5, 20]),
        )
        row = (
            event_time.date(),
            registration,
            sensor_mean,
            *kpis,
            rng.choice([label] * 12 + [None, 2.0, nan]),
        )
        labeled_days += [row] * rng.choice([1, 1, 1, 4])

    return {
        "sensor_files": files,
        "aircraft_utilization": utilization,
        "operation_interruptions": interruptions,
        "scoring_requests": requests,
        "labeled_days": labeled_days,
        "tree_models": make_edge_case_models(),
    }
