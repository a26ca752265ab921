"""A complete set of small input tables in which nearly every row is an edge case.

All data, including the malformed JSON and CSV, is synthetic.
"""

import json
import math
from datetime import datetime, timedelta
from functools import cache
from random import Random

from sensorweave.plans.stations.mapping import MEASURANDS
from sensorweave.sources.tables import columns_of
from tests.building import block, march, payload, station, step

# Start days of two-day windows around both DST transitions and the queries' date filter boundaries.
_DAYS = (8, 14, 21, 24, 29)
_RESOURCES = (
    "battery_voltage",
    "load_current",
    "cabinet_temperature",
    "signal_strength",
    "Battery_Voltage",
)
_VALID_PAYLOAD = payload(step(march(8)))

# Pairs of (payload, expected status).
DOCUMENTS = [
    (None, "empty"),
    ("", "empty"),
    (" \t\r\n", "empty"),
    ("<html>Busy</html>", "not_json"),
    (_VALID_PAYLOAD[:-1], "not_json"),
    (_VALID_PAYLOAD + " x", "not_json"),
    (_VALID_PAYLOAD + _VALID_PAYLOAD, "not_json"),
    (f"{_VALID_PAYLOAD},{_VALID_PAYLOAD}", "not_json"),
    (_VALID_PAYLOAD + "]}", "not_json"),
    (_VALID_PAYLOAD.replace('"', "'"), "not_json"),
    (" ", "not_json"),
    ("null", "no_timeseries"),
    ("17", "no_timeseries"),
    ('"text"', "no_timeseries"),
    (f"[{_VALID_PAYLOAD}]", "no_timeseries"),
    (json.dumps(_VALID_PAYLOAD), "no_timeseries"),
    ('{"error": {"code": 429}}', "no_timeseries"),
    ('{"properties": 3}', "no_timeseries"),
    ('{"properties": {"timeseries": null}}', "no_timeseries"),
    ('{"properties": {"timeseries": {}}}', "no_timeseries"),
    ('{"properties": {"timeseries": "[]"}}', "no_timeseries"),
    ('{"Properties": {"timeseries": []}}', "no_timeseries"),
    (payload(None), "bad_step"),
    (payload(step(march(8)), 5), "bad_step"),
    (payload([step(march(8))]), "bad_step"),
    (payload({"time": "2025-03-08T00:00:00Z", "data": {}}), "bad_step"),
    (
        payload({"time": "2025-03-08T00:00:00Z", "data": {"instant": {"details": []}}}),
        "bad_step",
    ),
    (payload(step(march(8), "4.0")), "bad_step"),
    (payload(step(march(8), "NaN")), "bad_step"),
    (payload(step(march(8), "")), "bad_step"),
    (payload(step(march(8), wind=True)), "bad_step"),
    (payload(step(march(8), next_1_hours=block("0.4"))), "bad_step"),
    (
        payload(step(march(8), next_1_hours=block(0.4), next_6_hours=block([1]))),
        "bad_step",
    ),
    (payload(step("soon"), step(march(8), {"value": 4})), "bad_step"),
    (payload(step(None)), "bad_time"),
    (payload(step(20250308)), "bad_time"),
    (payload(step("2025-02-30T00:00:00Z")), "bad_time"),
    (payload(step("2025-03-08T24:00:00Z")), "bad_time"),
    (payload(step("2025-03-08T23:59:60Z")), "bad_time"),
    (payload(step("2025-03-08T06:00:00+01:00")), "bad_time"),
    (payload(step("2025-03-08T06:00:00.000Z")), "bad_time"),
    (payload(step("2025-3-8T06:00:00Z")), "bad_time"),
    (payload(step("2025-03-08T06:00:00Z\n")), "bad_time"),
    (payload(step(march(8)), step("never", None)), "bad_time"),
    (payload(), "ok"),
    (f"\n {payload(step(march(9, 2), 0, 0), indent=2)}\r\n", "ok"),
    (payload(step(march(8), None)), "ok"),
    (payload(step(march(8), next_1_hours="none", next_6_hours=block(6))), "ok"),
    (payload(step(march(8), next_1_hours={"details": 3})), "ok"),
    (payload(step(march(8), 1e-7, next_1_hours=block(2.5e-7))), "ok"),
    (
        '{"seal": "x", "malformed": 1, "items": [], "properties": {"timeseries": []}}',
        "ok",
    ),
]

# Pairs of (CSV line, expected rejection reason). None means the line is not rejected.
LINES = [
    ("N1,Plain,Åby,60.5,-5,urban,-3,1999", None),
    ('"N2","a, ""b""",""," 1","2",x,"3","4"', "bad_latitude"),
    ('"N2","a, ""b""","","1","2",x,"3","4"', None),
    ("N3, back\\slash ,,,,,,", None),
    ('N4,"ends\\",#,007.50,-0.25,NULL,000000000000000001,85', None),
    ('N5,"' + 'long ""quoted"" ' * 2_000 + '",,,,,,', None),
    ('N6,"""",,,,,,', None),
    ("station_id,name,municipality,,,station_type,,", None),
    ('N7,"open,Åby,1,2,x,3,4', "broken_quoting"),
    ('N7,"closed"late,Åby,1,2,x,3,4', "broken_quoting"),
    ('N7,in"side,Åby,1,2,x,3,4', "broken_quoting"),
    ('N7, "padded",Åby,1,2,x,3,4', "broken_quoting"),
    (" ", "field_count"),
    ("N7,Few,Åby,1,2,x,3", "field_count"),
    ("N7,Comma,Åby,60,5,2,x,3,4", "field_count"),
    (",Nameless,Åby,1,2,x,3,4", "missing_station_id"),
    ('"",Nameless,Åby,1,2,x,3,4', "missing_station_id"),
    ("N7,A,Åby,1e3,2,x,3,4", "bad_latitude"),
    ("N7,A,Åby,1,.5,x,3,4", "bad_longitude"),
    ("N7,A,Åby,1,NaN,x,3,4", "bad_longitude"),
    ("N7,A,Åby,1,2,x,3.0,4", "bad_elevation_m"),
    ("N7,A,Åby,1,2,x,+3,4", "bad_elevation_m"),
    ("N7,A,Åby,1,2,x,1234567890123456789,4", "bad_elevation_m"),
    ("N7,A,Åby,1,2,x,3,١٩٩٩", "bad_installed_year"),
    ("N7,A,Åby,1,2,x,3,1999\r", "bad_installed_year"),
]


def stations() -> list[tuple]:
    rng = Random(1)
    regular = [
        station(
            f"ST{number:03}",
            municipality=rng.choice(["Åby", "Åby", "Indre <Vik>"]),
            latitude=round(rng.uniform(63.9, 64.2), 5),
            longitude=round(rng.uniform(11.8, 12.2), 5),
            station_type=["mountain", "coastal", "urban"][number % 3],
            elevation_m=rng.randrange(1500),
        )
        for number in range(1, 14)
    ]
    incomplete = [
        station(f"NULL_{column}", **{column: None})
        for column in columns_of("stations")[1:]
    ]
    edge_cases = [
        station("TWIN1", name="Twin", station_type="COASTAL", latitude=64.0),
        station("TWIN2", name="Twin", station_type="Coastal"),
        station(
            "ST001 ", name='a "quote", a \\ and\r\na break\t ', municipality="åby "
        ),
        station("st001", name="", municipality="", station_type="", installed_year=85),
        station(
            'ST<{|}>^`\\"\x01',
            station_type="coastal ",
            installed_year=-850,
            elevation_m=-2,
        ),
        station(
            "ST\U0001f30a",
            station_type="ØDE  øy-land",
            latitude=-0.00001,
            longitude=0.00005,
        ),
        station(
            "ST～",
            station_type="o'neill's 2nd\tfield",
            latitude=-0.0,
            longitude=-12.03125,
        ),
        station("a b", name="Same line"),
        station("a%20b", name="Same line"),
        station("EAST", latitude=10.0, longitude=179.99),
        station("WEST", latitude=10.0, longitude=-179.99),
        station("POLE1", latitude=89.99, longitude=0.0),
        station("POLE2", latitude=89.99, longitude=180.0),
    ]
    rows = regular + incomplete + edge_cases
    return rows + rows[::4]


def station_lines() -> list[tuple]:
    header = ",".join(columns_of("stations"))
    files = [
        (10, [header, "", *(line for line, _ in LINES), LINES[0][0]]),
        (
            12,
            [
                "ST002,Newest,Nyby,64,12,harbour,5,2001",
                "ST003,First,Åby,1,1,urban,1,2000",
                "ST003,,,,,,,",
            ],
        ),
        (
            9,
            [
                header,
                "ST002,Late and old,Åby,64,12,urban,5,2001",
                "st001,Mended,Åby,65,12,urban,7,1985",
            ],
        ),
        (
            12,
            [
                "TWIN2,Twin,Åby,65.0,12.0,Coastal,7,1950",
                "NULL_name,,Åby,65,12,coastal,7,1950",
            ],
        ),
    ]
    rows = [
        (f"file-{n}.csv", march(day), line)
        for n, (day, lines) in enumerate(files)
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _random_timestamps(rng: Random, interval_hours: list[float]) -> list[datetime]:
    timestamps = []
    for day in _DAYS:
        timestamp = march(day, rng.choice(interval_hours))
        while timestamp < march(day + 2):
            timestamps.append(timestamp)
            timestamp += timedelta(hours=rng.choice(interval_hours))
    return timestamps


def measurements() -> list[tuple]:
    rng, rows = Random(2), []
    intervals_by_station = {
        f"ST{number:03}": [1] * 8 + [3, 6, 7] for number in range(2, 13)
    }
    intervals_by_station |= {
        name: [0.5, 3, 6, 6 + 1e-9]
        for name in ("TWIN1", "TWIN2", "ST001 ", "st001", "NULL_name", "ELSE")
    }
    intervals_by_station["ST001"] = [1e-7, 0.001, 0.3, 0.25]
    for station_id, interval_hours in intervals_by_station.items():
        temp_tenths = rng.randrange(-30, 30)
        for timestamp in _random_timestamps(rng, interval_hours):
            is_stuck = station_id in ("ST001", "ST005") and timestamp.day in (14, 15)
            temp_tenths += 0 if is_stuck else rng.randrange(-6, 7) - temp_tenths // 20
            spike = 0 if is_stuck else rng.choice([0] * 30 + [100, -101, 250])
            wind = (
                None
                if station_id == "ST007"
                else rng.choice([None, 0.0, 8.0, 10.8, 13.9, 13.8, 21.4, 3.3])
            )
            row = (
                station_id,
                timestamp,
                (temp_tenths + spike) / 10,
                wind,
                rng.choice([None, 0.0, 0.0, 1.0, 2.35]),
            )
            rows += [row] * rng.choice([1] * 12 + [2, 5])
            if not is_stuck and rng.random() < 0.05:
                rows.append(
                    (
                        station_id,
                        timestamp,
                        (temp_tenths + rng.choice([0, 5])) / 10,
                        None,
                        1.5,
                    )
                )
    rows += [
        ("HALF", march(9, 2.5), 0.1),
        ("HALF", march(9, 2.5), 0.2),
        ("ONCE", march(30, 2), -0.25),
    ]
    rows += [
        ("OLD", datetime(1969, 12, 31, 22, 30), -1.0),
        ("OLD", datetime(1970, 1, 1, 4, 30), -2.0),
    ]
    rng.shuffle(rows)
    return [(*row, None, None)[:5] for row in rows]


def forecast_docs() -> list[tuple]:
    rng = Random(3)
    documents = [
        (f"ST00{n % 3 + 1}", march(8), text) for n, (text, _) in enumerate(DOCUMENTS)
    ]
    documents.append(("ONLY_BAD", march(23), None))
    for _ in range(40):
        day, steps = rng.choice(_DAYS), []
        for hour in rng.choices(range(48), k=20):
            block_options = [
                None,
                {},
                block(None),
                block(0),
                *(block(rng.randrange(60) * 3 / 10) for _ in range(4)),
            ]
            blocks = {
                f"next_{hours}_hours": rng.choice(block_options)
                for hours in (1, 6)
                if rng.random() < 0.6
            }
            temperature = rng.choice(
                [None, 0, rng.randrange(-50, 50) / 10, rng.randrange(-50, 50) / 10]
            )
            steps.append(
                step(
                    march(day, hour), temperature, rng.choice([None, 3, 4.5]), **blocks
                )
            )
        station_id = rng.choice(
            ["ST001", "ST001", "ST003", "TWIN1", "TWIN2", "NULL_name", "ELSE"]
        )
        fetched_at = march(day - 1, rng.choice([0, 0, 24, 30.5]))
        documents += [(station_id, fetched_at, payload(*steps))] * rng.randint(1, 2)
    rng.shuffle(documents)
    return [(fetch_id, *document) for fetch_id, document in enumerate(documents)]


def series_points() -> list[tuple]:
    rng, rows = Random(4), []
    values = [
        10.9,
        11.7,
        11.8,
        12.0,
        12.1,
        12.39,
        12.4,
        13.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    for logger_id, interval_hours in {
        "LG1": [0.001, 1, 2],
        "LG2": [3, 6],
        "lg2": [7],
        "LG3": [2.5, 9],
        "LG9": [20],
    }.items():
        for timestamp in _random_timestamps(rng, interval_hours):
            for resource in rng.choices(_RESOURCES, weights=[5, 3, 1, 1, 1], k=4):
                received_at = timestamp + timedelta(days=rng.choice([0, 0, 3]))
                rows += [
                    (resource, logger_id, timestamp, rng.choice(values), received_at)
                ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def context_triples() -> list[tuple]:
    rng = Random(5)
    station_iris = [f"wx:ST{number:03}" for number in range(1, 31)] + [
        "ST001",
        "wx:\U0001f30a",
        "wx:～",
    ]
    sensors = [f"eq:sensor-{number}" for number in range(12)]
    components = (
        sensors + [f"eq:part:{number}" for number in range(8)] + station_iris[:3]
    )
    series_nodes = [f"eq:ts/{number}" for number in range(10)]
    aliases = [
        *components,
        "http://depot.example/1",
        "old:",
        "eq",
        ":x",
        "who:knows",
        "a",
        "\U0001f30a",
        "～",
    ]
    literals = ["1", "+1", "-0850", "85", "1.", ".5", ".", "1.0E1", "10.0", "1e"]
    literals += ["INF", "+INF", " 1", "2011\n", "٣", ""]
    triple_specs = [
        (45, station_iris, "relaysTo", station_iris, "iri"),
        (5, station_iris[:4] + ["wx:alone"], "type", ["wx:Gateway"], "iri"),
        (22, sensors, "type", ["wx:Sensor", "wx:Sensor", "wx:Voltmeter"], "iri"),
        (16, station_iris[:4], "hasSensor", sensors, "iri"),
        (25, sensors, "installedAt", station_iris[:4] + station_iris[-4:], "iri"),
        (30, components, "componentOf", components, "iri"),
        (25, sensors, "hasTimeseries", series_nodes, "iri"),
        (
            16,
            series_nodes,
            "hasExternalId",
            ["LG1", "LG1", "LG2", "LG3", "LG4"],
            "string",
        ),
        (16, series_nodes, "hasResource", [_RESOURCES[0], *_RESOURCES[:3]], "string"),
        (14, series_nodes, "hasUnit", ["unit:volt", "unit:ampere"], "iri"),
        (
            40,
            components,
            "label",
            ["Mast", "mast", "", "eq:sensor-1", "\U0001f30a", "～"],
            "string",
        ),
        (20, sensors, "serialNumber", ["0042", "42", "A"], "string"),
        (60, components, "installedYear", literals, "gYear"),
        (60, components, "mountHeight", literals, "double"),
        (60, components, "channels", literals, "long"),
        (16, aliases, "sameAs", aliases, "iri"),
        (4, aliases, "", aliases, "iri"),
    ]
    triples = []
    for count, subjects, predicate, objects, object_type in triple_specs:
        triples += [
            (rng.choice(subjects), predicate, rng.choice(objects), object_type)
            for _ in range(count)
        ]
        wrong_type = "string" if object_type == "iri" else "iri"
        triples += [
            (subjects[-1], predicate, objects[0], wrong_type),
            (None, predicate, objects[0], object_type),
        ]
        triples.append((subjects[0], predicate, None, object_type))
    triples += [
        (o, "installedAt", s, object_type)
        for s, p, o, object_type in triples[::2]
        if p == "hasSensor"
    ]
    triples += [
        ("eq:ring-a", "componentOf", "eq:ring-b", "iri"),
        ("eq:ring-b", "componentOf", "eq:ring-a", "iri"),
        ("eq:loop", "componentOf", "eq:loop", "iri"),
        ("wx:loop", "relaysTo", "wx:loop", "iri"),
        *(
            (sensor, "hasTimeseries", node, "iri")
            for sensor in ("eq:ring-a", "eq:loop")
            for node in series_nodes[:4]
        ),
        *((node, "hasUnit", "unit:celsius", "iri") for node in series_nodes[::2]),
        (series_nodes[1], "hasUnit", "unit:celsius", "string"),
    ]
    run_timestamps = [
        datetime(2025, 1, 31),
        datetime(2025, 2, 1),
        march(9, 2.5),
        march(30),
    ]
    rows = [
        (*triple, rng.choice(run_timestamps))
        for triple in triples
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    rng.shuffle(rows)
    return rows


def limit_triples() -> list[tuple]:
    rng = Random(7)
    sensors = [
        None,
        "EQ:SENSOR-1",
        "eq:ring-a",
        *(f"eq:sensor-{number}" for number in range(11)),
    ]
    literals = ["11.8", "12,1", " 12 ", "1.24E+01", "+11.", "-.5", "13.0"] * 2
    literals += [None, "", "low", "INF", "NaN", "1e999", "12d", "1_2", "12\n"]
    object_types = ["double", "double", "string", "long", "iri"]
    run_timestamps = [datetime(2025, 1, 31), march(9, 2.5)]
    column_choices = (
        sensors,
        ["lowerLimit", "upperLimit", "comment"],
        literals,
        object_types,
        run_timestamps,
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(160)]
    return [
        *rows,
        *rows[:20],
        ("eq:loop", "upperLimit", "12.4", "double", run_timestamps[0]),
    ]


def axioms() -> list[tuple]:
    return [
        ("wx:Voltmeter", "subClassOf", "wx:Sensor"),
        ("wx:Voltmeter", "subClassOf", "wx:Electrical"),
        ("wx:Sensor", "subClassOf", "wx:Device"),
        ("wx:Device", "subClassOf", "wx:Thing"),
        ("wx:Thing", "subClassOf", "wx:Device"),
        ("wx:Gateway", "subClassOf", "wx:Station"),
        ("installedAt", "inverseOf", "hasSensor"),
        ("standsAt", "inverseOf", "hasSensor"),
        ("sameAs", "inverseOf", "sameAs"),
        ("standsAt", "domain", "wx:Sensor"),
        ("hasSensor", "domain", "wx:Station"),
        ("componentOf", "range", "wx:Holder"),
        ("channels", "domain", "wx:Voltmeter"),
        ("channels", "datatype", "long"),
        ("installedYear", "datatype", "gYear"),
        ("mountHeight", "datatype", "double"),
        ("label", "datatype", "string"),
    ]


def make_retail_tables() -> dict[str, list[tuple]]:
    rng = Random(6)

    def pick_or_null(*values: object) -> object:
        return rng.choice([None, *values * 3])

    segments = ["BUILDING", "BUILDING", "building"]
    event_types = ["view", "View", "a/b"]
    customers = [
        (
            key,
            pick_or_null(f"Customer {key}"),
            pick_or_null(0, 1, 2, 99),
            pick_or_null(-5.25, 0.0),
            pick_or_null(*segments),
        )
        for key in range(-1, 20)
    ]
    events = [
        (
            n // 2,
            pick_or_null(march(9, 2.5)),
            pick_or_null(*range(-1, 22)),
            pick_or_null(*event_types),
            pick_or_null(1.5, n, math.nan),
            None,
        )
        for n in range(400)
    ]
    orders = [
        (
            key,
            pick_or_null(*range(-1, 22)),
            pick_or_null("1-URGENT", "1-URGENT", "1-urgent"),
        )
        for key in range(-2, 120)
    ]
    ship_dates = [datetime(1995, 12, 31, 23, 30), datetime(1996, 1, 1), march(9, 2.5)]
    line_items = [
        (
            n % 125 - 2,
            pick_or_null(0.0, 3.0),
            pick_or_null(9.5, n, math.inf),
            pick_or_null(0.0, 0.05),
            pick_or_null("R", "r"),
            pick_or_null(*ship_dates),
        )
        for n in range(900)
    ]
    line_items += line_items[:99]
    nations = [(0, "NORTH", 0), (1, "NORTH", 0), (2, "SOUTH", 1)]
    return {
        "customer": customers,
        "nation": nations,
        "events": events,
        "orders": orders,
        "lineitem": line_items,
    }


@cache
def all_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    builders = (
        stations,
        station_lines,
        measurements,
        forecast_docs,
        series_points,
        context_triples,
        limit_triples,
        axioms,
    )
    prefixes = [
        ("wx", "http://example.org/"),
        ("eq", "http://example.org/equipment/"),
        ("old", "urn:old:"),
    ]
    return (
        {builder.__name__: builder() for builder in builders}
        | make_retail_tables()
        | {"measurands": MEASURANDS, "prefixes": prefixes}
    )
