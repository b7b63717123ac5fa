"""Small edge-case tables: hot keys, duplicates, ties, boundary values, special characters and malformed records.

All data is synthetic, and the corrupted text is intentional.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests.building import at, data_line, message

START = at("00:00")
STEP = timedelta(minutes=5)

NAMES = ["hot.example"] * 6 + [
    "b.example",
    "B.EXAMPLE",
    " b.example ",
    " ",
    'comma,"quote"',
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "～",
    "\U0001f600",
]
TITLES = ["Hot"] * 5 + ["A", "B", "C", "a", "x]]y", "two\nlines", "", None, 7]
USERS = ["Busy"] * 5 + ["Ann", "ann", "Bo", "Cy", " ", "\U0001f600", "", None, 42]
LOOSE_SCALARS = [
    None,
    True,
    False,
    0,
    1,
    -3.9,
    1.0,
    0.0,
    2**31,
    "",
    " 7 ",
    "+8",
    "3.9",
    "false",
]
LOOSE_VALUES = [*LOOSE_SCALARS, [], [0], {}, {"z": 1, "a": [2]}]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = Random(seed)
    return {
        "feed_lines": _feed_lines(rng),
        "message_log": _message_log(rng),
        "wiki_lookup": _lookup(rng),
        "throughput_history": _history(rng, names=None),
        "wiki_history": _history(rng, [*NAMES, ""]),
        "family_history": _history(rng, ["Other", "Books", "Maps, Charts", ""]),
        "snapshot_files": _snapshot_files(rng),
        "fallback_files": [
            (
                "by_wiki_sample.csv",
                "samples/by_wiki_sample.csv",
                START,
                _snapshot_text(rng),
            )
        ],
    }


def _feed_lines(rng: Random) -> list[tuple]:
    noise = [
        b"",
        b":ok",
        b"id: 7",
        b"DATA: {}",
        b"data:",
        b"data: [DONE]",
        b"data: {bad",
        b"data: [1]",
        b"x data: {}",
    ]
    edge_cases = [
        b"data:{}",
        b'\tdata: {"title":"\xff\xe3\x82"}\r',
        ' data: {"a.b":null}　'.encode(),
    ]

    def make_event_line() -> bytes:
        time = START + rng.randrange(150) * STEP
        dt_values = [
            f"{time:%Y-%m-%dT%H:%M:%S}{end}"
            for end in ("Z", "Z", ".25Z", "", "+02:00", "-05:00", ".123456Z")
        ]
        dt_values += [f" {time}\t", "2025-03-09", " ", 5, None]
        meta = {"dt": rng.choice(dt_values), "domain": rng.choice(NAMES)}
        fields = {
            name: rng.choice(LOOSE_VALUES)
            for name in ("namespace", "type", "title", "user", "bot", "minor")
        }
        fields["comment"] = rng.choice(
            ["\U0001f600" * 2048, "é" * 2049, ["x" * 3000], "short", "short", None]
        )
        fields["timestamp"] = rng.choice(
            [1741478400, 1741478400.9995, "01741478400", "1.5", True, 1741478400000]
        )
        fields["meta"] = rng.choice(
            [meta, meta, meta, {**meta, "uri": {"b": 1}, "domain": ""}, "text", []]
        )
        return data_line(
            {name: value for name, value in fields.items() if rng.random() < 0.9}
        )

    rows = []
    for connection_id in rng.sample(range(40), 40):
        opened_at = START + rng.randrange(60) * STEP
        for _ in range(rng.choice([1, 5, 30])):
            line = (
                make_event_line()
                if rng.random() < 0.7
                else rng.choice(noise + edge_cases)
            )
            received_at = (
                opened_at
                + rng.choice([0, 0, 1, 2]) * STEP
                + timedelta(microseconds=rng.choice([0, 0, 1999]))
            )
            rows.append((len(rows), connection_id, received_at, line))
    return rows


def _message_log(rng: Random) -> list[tuple]:
    malformed_payloads = [
        None,
        b"",
        b"null",
        b"{}",
        b"[" + message() + b"]",
        message()[:-9],
        b"\xff\xfe",
    ]
    invalid_overrides = [
        *({"schema_version": version} for version in ("2.0", 1, 1.0, None)),
        {"event_time": None},
        *(
            {"event_time": time}
            for time in (
                "2025-02-30T10:00:00Z",
                "2025-03-09T24:00:00Z",
                "2025-03-09T10:00:00Z\n",
            )
        ),
        *({"wiki": wiki} for wiki in (None, "", 5)),
    ]
    rows, offsets = [], [2**33 - 5, -70, 0]
    for message_id in rng.sample(range(-50, 5000), 1500):
        logged_at = (
            START
            + rng.randrange(440) * STEP
            + timedelta(microseconds=rng.choice([0, 0, 500, 30_000_000]))
        )
        delay = rng.choice([0] * 12 + [1, 2, 3, 30, 200, -2, -3]) * STEP
        time = (
            logged_at.replace(microsecond=0)
            - delay
            + timedelta(milliseconds=rng.choice([0, 0, 0, 1, -1, 60_000]))
        )
        fields = {
            "wiki": rng.choice(NAMES),
            "title": rng.choice(TITLES),
            "user": rng.choice(USERS),
            "event_type": rng.choice(
                ["edit"] * 5 + ["new", "new", "log", "log", "", None]
            ),
            "bot": rng.choice([False] * 4 + [True, None, "true", 1]),
            "minor": rng.choice([True, False, None, "no"]),
            "namespace_id": rng.choice([0, 0, 14, -1, None, 2**31, 1.0, "4", [1]]),
            "comment": rng.choice(
                [f"renamed to [[{rng.choice(TITLES)}]]"] * 3
                + ["renamed to [[A]]\n", None]
            ),
            **(rng.choice(invalid_overrides) if rng.random() < 0.08 else {}),
        }
        payload = message(time, **fields)
        if rng.random() < 0.2:
            hot_key_payloads = [message("11:55", "hot.example", user="Busy")] * 9
            payload = rng.choice(
                [*malformed_payloads, *hot_key_payloads, *(row[5] for row in rows[-5:])]
            )
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 63, 64, 1000])
        key = rng.choice(NAMES) if partition else None
        rows.append(
            (message_id, partition, offsets[partition], logged_at, key, payload)
        )
    return rows


def _lookup(rng: Random) -> list[tuple]:
    values = [
        None,
        "",
        " ",
        "Books",
        "Other",
        "Maps, Charts",
        'The "Shelf"',
        " padded ",
        "two\nlines",
        "null",
    ]
    wikis = [
        "hot.example",
        "b.example",
        "B.example ",
        "unused.example",
        "",
        None,
        *NAMES[-7:-2],
    ]
    return [(rng.choice(wikis), *rng.choices(values, k=3)) for _ in range(18)] * 2


def _history(rng: Random, names: list[str] | None) -> list[tuple]:
    batch_intervals = [
        timedelta(seconds=seconds) for seconds in (30, 30, 120, 120.000001, 0.6, 900)
    ]
    rows, written_at = [], at("23:00", day=8)
    for _ in range(40):
        written_at += rng.choice(batch_intervals)
        for _ in range(rng.choice([1, 3, 20])):
            window_start = (
                at("23:45", day=8) + rng.choice([0, 0, 0, 1, 2, 3, 15, 30]) * STEP
            )
            count = rng.choice([0, 1, 2, 2, 16, 80, 2000])
            series_values = (
                (rng.choice(names), count)
                if names
                else (count, rng.choice([None, 0, 1, 3, 23]))
            )
            window_end = rng.choice([window_start + STEP] * 4 + [None])
            rows += [
                (window_start, window_end, *series_values, written_at)
            ] * rng.choice([1, 1, 1, 2])
    return rows


def _snapshot_files(rng: Random) -> list[tuple]:
    names = [
        "throughput_latest.csv",
        "by_wiki_latest.csv",
        "project_family_latest.csv",
        "by_wiki_latest.csv.tmp",
    ]
    return [
        (
            f"exports/{export_id}/{name}",
            export_id,
            name,
            START + export_id * STEP,
            _snapshot_text(rng),
        )
        for export_id in range(30)
        for name in rng.sample(names, rng.choice([1, 3, 4]))
    ]


def _snapshot_text(rng: Random) -> str:
    invalid_times = ["2025-02-30T10:00:00", "2025-03-09T24:00:00", "soon", ""]
    times = ["2025-03-09T02:30:00", "2025-03-09 02:35:59.999999999Z", *invalid_times]
    counts = [
        "0",
        "3",
        "23",
        "80",
        "2000",
        " +16 ",
        "-5",
        "1234567",
        "1.5",
        "9" * 19,
        "\t7",
        "many",
        "",
    ]
    names = ["a.example", " padded ", '"quoted"', "\U0001f600", "～", ""]
    values = dict.fromkeys(["window_start", "window_end", "batch_written_at"], times)
    values |= {
        "edit_count": counts,
        "bot_edit_count": counts,
        "wiki": names,
        "project_family": names,
    }
    header = rng.sample(list(values), rng.choice([5, 7, 7])) + rng.choices(
        list(values), k=rng.choice([0, 1])
    )
    lines = [",".join(rng.choice([name, f" {name}\t"]) for name in header)]
    for _ in range(rng.choice([0, 3, 12, 12])):
        row = [*(rng.choice(values[name]) for name in header), "extra"]
        lines += [
            ",".join(row[: rng.choice([2, len(header), len(header), len(row)])]),
            *rng.choice([[], ["  "]]),
        ]
    return rng.choice(["", *[rng.choice(["\n", "\r\n", "\n\n  "]).join(lines)] * 9])
