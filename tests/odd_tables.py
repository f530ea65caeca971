"""Small edge-case tables for tests. All data, including the corrupt bytes, is synthetic.

Timestamps fall on or within one microsecond of the jobs' time boundaries, offsets cross slice
boundaries, and in some partitions the offset order differs from the arrival order.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallymark.functions.text import BYTE_ORDER_MARK
from tallymark.plans import DEFAULT_TIMESTAMP
from tallymark.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table

Tables = dict[str, list[tuple]]

# The last two sort differently by code point and by UTF-16 code unit.
TOPICS = ["t", "T", "t ", "u%_'", "ｚ", "😀"]
PARTITIONS = [(topic, number) for topic in TOPICS for number in (0, 2**33)]
FIRST_OFFSETS = [0, 2**14 - 20, 2**40 - 7, 61]
WORDS = [
    "a",
    "b",
    "A",
    "ab",
    "",
    "",
    "c\td",
    "é",
    "ｚ",
    "😀",
    "req=1",
    "req=20",
    ".*",
    "%",
]
TEXTS = [
    "",
    " ",
    "   ",
    "a b",
    "a b ",
    " a  b",
    "\N{NO-BREAK SPACE}",
    "\N{REPLACEMENT CHARACTER}",
]
MALFORMED_UTF8 = [
    b"\xff",
    b"\xfe",
    b"a \xc3",
    b"\xe2\x82 b",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98 \x80\x80",
]
KEYS = [None, b"", b"k", b"k", b"K", b"k ", b"\xff", b"\xfe"]
INVALID_OFFSETS = [
    None,
    "",
    " 5",
    "5 ",
    "5\n",
    "1e3",
    "2.0",
    "+",
    "--1",
    "٣",
    str(2**63),
]


def make_timestamp(seconds: float = 0, micros: int = 0) -> datetime:
    return DEFAULT_TIMESTAMP + timedelta(seconds=seconds, microseconds=micros)


def make_record(
    offset, seconds=0, value=b"v", key=b"k", created=None, topic="t", partition=0
) -> tuple:
    created_at = None if created is None else make_timestamp(created)
    return topic, partition, offset, key, value, created_at, make_timestamp(seconds)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write each table as a single-file Parquet directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def _random_timestamp(rng: random.Random) -> datetime:
    return make_timestamp(5 * rng.randrange(-40, 40), rng.choice([0, 0, 0, 1, -1]))


def _random_text(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return rng.choice(TEXTS)
    return " ".join(
        rng.choices([*WORDS, f"w{rng.randrange(60)}"], k=rng.randrange(1, 8))
    )


def _generate_topic_records(rng: random.Random, first_offsets: dict) -> list[tuple]:
    rows = []
    for index, partition in enumerate(PARTITIONS):
        arrival_times = [
            _random_timestamp(rng)
            for _ in range(250 if index == 1 else rng.choice([1, 6, 60]))
        ]
        if index % 3 == 0:
            arrival_times.sort()
        offset, messages = first_offsets[partition], []
        for arrived_at in arrival_times:
            delay = timedelta(
                seconds=rng.choice([0, 30, -5, 900]), microseconds=rng.randint(-1, 1)
            )
            outlier_time = arrived_at.replace(year=rng.choice([1970, 1600]))
            value = rng.choice(
                [
                    None,
                    rng.choice(MALFORMED_UTF8),
                    b"a\r\nb",
                    *[_random_text(rng).encode()] * 7,
                ]
            )
            new_message = (
                rng.choice(KEYS),
                value,
                rng.choice([None, outlier_time, *[arrived_at - delay] * 6]),
            )
            messages.append(
                rng.choice(messages[-8:])
                if messages and rng.random() < 0.4
                else new_message
            )
            rows.append((*partition, offset, *messages[-1], arrived_at))
            offset += rng.choices([1, 2, 64, 2**15, 2**35], [90, 6, 2, 1, 0.3])[0]
    return rows


def _generate_text_files(rng: random.Random) -> list[tuple]:
    texts = [
        "",
        "\n",
        "\r\n",
        "\n\r",
        "a",
        "a\r\r\nb\n\n",
        "a\x0b\x85\N{LINE SEPARATOR}b",
    ]
    texts += [BYTE_ORDER_MARK + text for text in ("", "\n", "req=1", BYTE_ORDER_MARK)]
    for _ in range(12):
        lines = (
            _random_text(rng) + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(rng.randrange(60))
        )
        texts.append("".join(lines) + rng.choice(["", "req=1"]))
    directories = [
        "",
        "/",
        "//",
        "/a/",
        "/a/b/",
        "/a//b/",
        "a/",
        "/a b/é/",
        "/A/",
        "/x\ny/",
    ]
    return [
        (
            file_id,
            rng.choice(directories) + rng.choice(["f.txt", ""]),
            _random_timestamp(rng),
            text,
        )
        for file_id, text in enumerate([*texts, texts[-1]])
    ]


def _generate_stored_offsets(rng: random.Random, first_offsets: dict) -> list[tuple]:
    rows = [("gone", 0, "5"), ("gone", 1, "x"), ("gone", 2, str(-(2**63)))]
    for partition, first_offset in first_offsets.items():
        for _ in range(rng.randrange(3)):
            offset = first_offset + rng.choice([-1, 0, 1, 6, 40, 2**50])
            valid_offset = rng.choice([str(offset), f"{offset:+}", f"{offset:025}"])
            rows.append(
                (
                    *partition,
                    rng.choice(
                        [valid_offset, valid_offset, rng.choice(INVALID_OFFSETS)]
                    ),
                )
            )
    return rows + rng.sample(rows, 3)


def _generate_consumed_ranges(rng: random.Random, first_offsets: dict) -> list[tuple]:
    rows = []
    for run_id in [*range(1, 16), 999]:
        batch_times = sorted(
            {_random_timestamp(rng) for _ in range(rng.randrange(1, 9))}
        )
        for partition in {
            PARTITIONS[1]: 0,
            **dict.fromkeys(rng.sample(list(first_offsets), 3)),
        }:
            start = rng.choice(
                [0, first_offsets[partition], first_offsets[partition] + 30]
            )
            for batch_at in batch_times:
                stop = max(start, first_offsets[partition]) + rng.choice(
                    [0, 0, 0, 1, 3, 17, 70, -2, 2**16]
                )
                stored_at = batch_at + timedelta(seconds=rng.choice([0, 0.25, 5, 20]))
                stored_at = None if rng.random() < 0.08 else stored_at
                rows.append((run_id, batch_at, *partition, start, stop, stored_at))
                start = stop + rng.choice([0, 0, 0, 0, 4, -3])
    return rows + rng.sample(rows, 25)


def _generate_broker_marks(rng: random.Random, first_offsets: dict) -> list[tuple]:
    return [
        (
            *partition,
            polled_at,
            rng.choice([None, first_offset, first_offset, first_offset + 5]),
            rng.choice([None, first_offset + 6, first_offset + 40, first_offset + 90]),
        )
        for partition, first_offset in first_offsets.items()
        for polled_at in sorted(
            {_random_timestamp(rng) for _ in range(rng.randrange(9))}
        )
    ]
