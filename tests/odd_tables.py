"""Small tables of edge-case rows. All data, including the malformed text, is synthetic.

Keys are skewed so that one user and one product each account for a third of the rows. Timestamps
fall on and around every boundary the jobs use, and row order is independent of event time.
"""

import json
import math
from datetime import UTC, timedelta, timezone
from random import Random

from bazaargraph.schema import EVENT_FIELDS
from tests.support import timestamp_at

_SECONDS_PER_DAY = 86_400
_UNICODE_IDS = ["\u00e9", "e\u0301", "\uff41", "\U0001f600"]
_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "NA",
    "p1",
    "s1",
    "U1",
    'a,"b"',
    "x\ny",
    "\\",
    *_UNICODE_IDS,
]
_CITIES = ["Town", " town ", "TOWN", "Évry", "évry", "", "  ", None]
_CATEGORIES = ["Tools", "Tools", "Toys", "Toys", "toys", "", None]
_ACTIONS = [*["AIME", "VOUT", "ACHAT"] * 6, "PROPOSE", "achat", "", None]
_PRICES = [*[10.0, 12.5, 20.0] * 4, 0.1, 5000.0, 0.0, -3.0, math.inf, math.nan, None]
_ROLES = ["USER", "USER", "SELLER", None]
_VERDICTS = ["clear", "clear", "Robot", "robot", "self_dealing", "ring", None]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00",
    "2025-03-13",
    "2025-03-13 10:00:00",
]
# Base times on five days, in seconds since midnight on 3 March, and the offsets added to them.
_BASE_TIMES = [
    day * _SECONDS_PER_DAY + second
    for day in (6, 9, 10, 11, 12)
    for second in (0, 19_800)
]
_TIME_OFFSETS = [
    0,
    0,
    0,
    1,
    2,
    29.999999,
    30,
    -0.000001,
    90,
    1800,
    3600,
    3600.000001,
    5400.000002,
]


def _random_id(rng: Random, prefix: str, n_ids: int) -> str | None:
    draw = rng.random()
    if draw < 1 / 3:
        return f"{prefix}0"
    return (
        rng.choice(_EDGE_CASE_IDS) if draw < 0.45 else f"{prefix}{rng.randrange(n_ids)}"
    )


def _random_timestamp_text(rng: Random, seconds: float) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(_INVALID_TIMESTAMPS)
    timestamp = timestamp_at(seconds)
    zone = timezone(timedelta(minutes=rng.choice([0, 60, -240, 330])))
    with_offset = timestamp.replace(tzinfo=UTC).astimezone(zone).isoformat()
    return rng.choice([timestamp.isoformat(), f"{timestamp.isoformat()}Z", with_offset])


def _generate_events(rng: Random, n_events: int) -> list[dict]:
    events = []
    for file_id in rng.sample(range(10 * n_events), n_events):
        base_time = rng.choice(_BASE_TIMES)
        fields = {
            "timestamp": _random_timestamp_text(
                rng, base_time + rng.choice(_TIME_OFFSETS)
            ),
            "user_id": _random_id(rng, "u", 25),
            "user_city": rng.choice(_CITIES),
            "product_id": _random_id(rng, "p", 40),
            "product_cat": rng.choice(_CATEGORIES),
            "seller_id": _random_id(rng, "s", 5),
            "action_type": rng.choice(_ACTIONS),
            "price": rng.choice(_PRICES),
        }
        if events and rng.random() < 0.1:
            fields = rng.choice(
                [rng.choice(events)] * 5 + [dict.fromkeys(EVENT_FIELDS)]
            )
        landed_at = timestamp_at(
            base_time + rng.choice([0, 0, 5, 120, 7200, 3 * _SECONDS_PER_DAY])
        )
        events.append({**fields, "file_id": file_id, "landed_at": landed_at})
    return events


def _generate_event_files(rng: Random) -> list[tuple]:
    files = []
    for event in _generate_events(rng, 250):
        record = {name: event[name] for name in EVENT_FIELDS}
        if record["price"] is not None and not math.isfinite(record["price"]):
            record["price"] = rng.choice(["12.5", "cheap", True, [1]])
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        edge_case_payloads = [
            "",
            " \r\n",
            "not json",
            "42",
            "[]",
            line[:-9],
            f"{line} and more",
            f"[{line}, {line}]",
            f"[{line}, 1]",
            f"{line}\r\n\r\n{line}\n",
            line.replace("seller_id", "Seller_Id"),
            json.dumps({**record, "user_id": 17, "extra": {"nested": [1, 2]}}),
        ]
        content = rng.choice(edge_case_payloads) if rng.random() < 0.4 else line
        files.append((f"event_{event['file_id']}.json", event["landed_at"], content))
    return files


def _generate_history(rng: Random) -> tuple[list[tuple], list[tuple]]:
    vertices, edges = [], []
    batch = []
    for batch_id in range(0, 90, 2):
        if rng.random() > 0.2 or not batch:
            batch = _generate_events(rng, rng.randint(1, 8))
        roles = [
            ("user_id", "USER"),
            ("product_id", "PRODUCT"),
            ("seller_id", "SELLER"),
        ]
        batch_vertices = list(
            dict.fromkeys((e[field], role) for e in batch for field, role in roles)
        )
        batch_edges = [(e["user_id"], e["product_id"], e["action_type"]) for e in batch]
        batch_edges += [(e["seller_id"], e["product_id"], "PROPOSE") for e in batch]
        for table, rows in ((vertices, batch_vertices), (edges, batch_edges)):
            written_rows = rng.choice([rows] * 7 + [[], rows[:-1], rows * 2])
            table += [(batch_id, *row) for row in written_rows]
    vertices += [
        (91, "u1", None),
        (91, "loner", "USER"),
        (91, "t1", "shop"),
        (91, "t1", "bot"),
    ]
    path_vertices = ["p0", *[f"t{n}" for n in range(9)]]
    edges += [
        (92, src, dst, "AIME") for src, dst in zip(path_vertices, path_vertices[1:])
    ]
    edges += [(93, "island", "shore", "ACHAT"), (93, "loop", "loop", "VOUT")]
    edges += [(94, vertex_id, "p1", "AIME") for vertex_id in _EDGE_CASE_IDS]
    return rng.sample(vertices, len(vertices)), rng.sample(edges, len(edges))


_HISTORY_FILES = [
    (
        "vertices/part-0.csv",
        'id,type\nu1,USER\n007,SELLER\nNA,PRODUCT\n,USER\n"a,""b""",USER\n',
    ),
    (
        "vertices/part-1.csv",
        'id,type\r\nu1,SELLER\r\n\r\nalone\r\n"",x\r\n u1 ,USER\r\n \n#1,USER',
    ),
    ("vertices/part-2.csv", "id,type\nlost,USER\nu2,USER,extra\n"),
    ("vertices/part-3.csv", "id,type"),
    ("vertices/part-4.csv", None),
    ("vertices/part-5.csv.bak", "id,type\nstray,USER\n"),
    ("vertices/_temporary/part-6.csv", "id,type\nstray,USER\n"),
    (
        "edges/part-0.csv",
        'src,dst,relationship\nu1,p1,AIME\nu1,p1,AIME\n,,\nu1,p\\\n"""",p1,"A"\n',
    ),
    ("edges/part-1.csv", 'src,dst,relationship\nlost,p1,AIME\n"open,p1,AIME\n'),
    ("edges/part-2.csv", 'src,dst,relationship\nin"side,p1,AIME\n'),
    ("edges/part-3.csv", "u1,p1,AIME\n"),
    ("edges/part-4.csv", ""),
    ("edges/export-5.csv", "src,dst,relationship\nstray,p1,AIME\n"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for every stored table, keyed by table name."""
    rng = Random(seed)
    vertices, edges = _generate_history(rng)
    return {
        "market_events": _generate_events(rng, 900),
        "event_files": _generate_event_files(rng),
        "vertex_history": vertices,
        "edge_history": edges,
        "history_files": _HISTORY_FILES,
        "audit_events": _generate_events(rng, 900),
        "account_reviews": [
            (
                n,
                _random_id(rng, "us"[n % 2], 25),
                rng.choice(_ROLES),
                rng.choice(_VERDICTS),
            )
            for n in rng.sample(range(200), 60)
        ],
    }
