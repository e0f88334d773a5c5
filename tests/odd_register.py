"""Synthetic person registry data, sampled from small value pools so that every edge case occurs.

Covers duplicate and incomplete names, overlapping and inverted validity intervals, out-of-order
snapshots, and timestamps in New York's spring daylight saving time gap.
"""

import random
import zlib
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tablesync.conventions import OPEN_END_TIMESTAMP
from tablesync.people.tables import SCHEMAS
from tests.support import create_arrow_table

FIRST_NAMES = [
    "Ann",
    "Ann",
    "Ann",
    "ANN ",
    "An",
    "Σίσυφος",
    "ΣΊΣΥΦΟΣ",
    "İda",
    "\tAnn",
    "",
    None,
]
LAST_NAMES = ["Lee", "Lee", "Lee", "nLee", "lee", "Lée", "Lée", "", None]
EMAIL_ADDRESSES = [
    "a@x.test",
    "a@x.test",
    "A@X.test ",
    "b@x.test",
    "c@x.test\n",
    "n/a",
    "",
    None,
]
ALL_LATIN1_CHARS = "".join(map(chr, range(256)))
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    " a\x00b ",
    "Straße ^[]\\ 😀",
    "+1 (555) 0-0",
    ALL_LATIN1_CHARS,
]
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120000)
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1, 2),
    datetime(2024, 2, 26, 2),
    DST_GAP_TIMESTAMP,
    DST_GAP_TIMESTAMP + timedelta(microseconds=1),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 2),
    datetime(2024, 12, 30, 2),
]
CLEANSING_RULES = [
    (":PRINT:", "upper,strip"),
    (":cntrl:", "delete upper"),
    (":lower:", None),
    ("a-zà-ö '", "keep ltrim rtrim"),
    ("^[]\\&&", "deleted"),
    ("--0", "keep"),
    (":", "keep"),
    ("😀", "delete lower"),
    (":digit:", "keep"),
    ("::", "keep"),
    ("z-a", "keep"),
    ("", "keep"),
    (None, "keep"),
]


class EdgeCaseDataGenerator:
    """Generate edge-case test data. Each table has a method of the same name returning its rows."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, output_dir: Path, empty: bool = False) -> Path:
        for table_name, schema in SCHEMAS.items():
            rows = [] if empty else getattr(self, table_name)()
            self._random.shuffle(rows)
            pq.write_table(
                create_arrow_table(rows, schema), output_dir / f"{table_name}.parquet"
            )
        return output_dir

    def person_source(self):
        return [(key, *self._person(key)) for key in self._keys()]

    def person_dim(self):
        return [(*row, self._pick("IUD")) for row in self.person_source()]

    def person_mirror(self):
        def compute_checksum(row):
            return zlib.crc32(
                "|".join("<null>" if v is None else str(v) for v in row).encode()
            )

        return [
            (*row, self._pick([compute_checksum(row[:4]), 7, None]))
            for row in self.person_dim()
        ]

    def person_history(self):
        rows = []
        for key in self._keys(400):
            start_index = self._random.randrange(len(EDGE_CASE_TIMESTAMPS) - 1)
            valid_to = self._pick(
                [EDGE_CASE_TIMESTAMPS[start_index + 1]] * 4
                + [OPEN_END_TIMESTAMP, self._pick(EDGE_CASE_TIMESTAMPS)]
            )
            current_flag = self._pick(
                "YYYYN" if valid_to == OPEN_END_TIMESTAMP else "N" * 20 + "Y"
            )
            rows.append(
                (
                    key,
                    *self._person(),
                    self._pick("IUD"),
                    EDGE_CASE_TIMESTAMPS[start_index],
                    valid_to,
                    current_flag,
                )
            )
        return rows

    def address_history(self):
        address_values = ["1 High St", "", None]
        rows = self.person_history()[::2]
        return [
            (*row[:3], *self._random.choices(address_values, k=3), *row[4:])
            for row in rows
        ]

    def person_corrections(self):
        rows = []
        for edit_id in self._keys(500):
            action = self._pick(["INSERT", "UPDATE", "UPDATE", "DELETE"])
            first_name, last_name, email = self._person()
            first_name = self._pick([first_name] * 20 + ["😀" * 20, "Ann".ljust(21)])
            email = (
                None if action == "DELETE" else self._pick([email] * 20 + ["x" * 51])
            )
            event_time = self._pick(EDGE_CASE_TIMESTAMPS) + timedelta(
                days=self._pick([0, 0, -1, 1, 2])
            )
            rows += [
                (edit_id, action, first_name, last_name, email, event_time, event_time)
            ] * self._copies()
        return rows

    def person_snapshots(self):
        rows = []
        for day_offset in range(-3, 7):
            snapshot_time = DST_GAP_TIMESTAMP + timedelta(days=day_offset)
            batch_delay = timedelta(days=self._pick([0, 0, 5]))
            for key in self._keys(60, share=self._pick([0.95, 0.9, 0.6])):
                row_delay = timedelta(hours=self._pick([1, 1, 24, 25, 300]))
                rows += [
                    (
                        key,
                        snapshot_time,
                        *self._person(key),
                        snapshot_time + batch_delay + row_delay,
                    )
                ] * self._copies()
        return rows

    def person_edits(self):
        rows = []
        for edit_id in self._keys(400):
            key = self._pick(
                [1, self._random.randrange(-3, 90), self._random.randrange(-3, 90)]
            )
            action = self._pick(["INSERT", "UPDATE", "UPDATE", "DELETE"])
            person = (None,) * 3 if action == "DELETE" else self._person(key)
            event_time = DST_GAP_TIMESTAMP + timedelta(
                minutes=10 * self._random.randrange(-20, 20)
            )
            arrival_time = event_time + timedelta(minutes=self._pick([0, 60, 61, 900]))
            rows += [
                (edit_id, action, key, *person, event_time, arrival_time)
            ] * self._copies()
        return rows

    def person_notes(self):
        timestamps = [
            *EDGE_CASE_TIMESTAMPS,
            datetime(2024, 5, 5),
            OPEN_END_TIMESTAMP,
            None,
        ]
        return [
            (
                key,
                *self._person()[:2],
                self._pick(timestamps),
                self._pick(EDGE_CASE_TEXTS),
                self._pick(EDGE_CASE_TEXTS),
            )
            for key in self._keys()
        ]

    def extract_lines(self):
        rows = []
        for line_id in self._keys(200):
            key = self._pick(
                [1, self._random.randrange(80), self._random.randrange(80)]
            )
            raw_key = self._pick(
                [key] * 5 + [f"00{key}", f"{key}\n", f"{key:019}", "sk", "٣", ""]
            )
            fields = [str(raw_key), *(value or "" for value in self._person(key))]
            edge_case_records = [
                fields[:1],
                [*fields, ""],
                *([fields[0], "😀" * n, "", ""] for n in (20, 21)),
            ]
            rows.append(
                (
                    line_id,
                    self._pick("ab"),
                    "\t".join(self._pick([fields] * 6 + edge_case_records)),
                )
            )
        return rows

    def clean_rules(self):
        return [
            (rule_id, *rule)
            for rule_id, rule in enumerate(CLEANSING_RULES * 3, start=2**31 - 5)
        ]

    def profile_source(self):
        return [
            (*self._profile(key), self._pick([None, None, "qaa"]))
            for key in self._keys()
        ]

    def profile_mirror(self):
        fax_numbers = [None, "1"]
        return [
            (*self._profile(key), self._pick(fax_numbers), self._pick("IUD"))
            for key in self._keys()
        ]

    def reviewed_pairs(self):
        labels = [0, 1, None]
        return [
            (k, *self._person(), *self._person(), self._pick(labels))
            for k in self._keys()
        ]

    def documents(self):
        return list(enumerate([*EDGE_CASE_TEXTS, " long\n" * 3000]))

    def _keys(self, count: int = 80, share: float = 0.8):
        return [key for key in range(-3, count) if self._random.random() < share]

    def _copies(self) -> int:
        return self._pick([1] * 8 + [2, 9])

    def _mostly_stable(self, key, pools):
        """Sample one value from each pool. If a key is given, its values are usually the same."""
        defaults = [
            pool[hash((key or 0, i)) % len(pool)] for i, pool in enumerate(pools)
        ]
        resample_prob = 1 if key is None else 0.15
        return [
            self._pick(p) if self._random.random() < resample_prob else v
            for p, v in zip(pools, defaults)
        ]

    def _person(self, key=None):
        return self._mostly_stable(key, [FIRST_NAMES, LAST_NAMES, EMAIL_ADDRESSES])

    def _profile(self, key):
        pools = [
            [date(1980, 1, 1), None],
            [Decimal("1.10"), Decimal("1.11"), None],
            [0.0, -0.0, float("nan"), None],
            [True, False, None],
            [*EDGE_CASE_TIMESTAMPS[3:5], None],
            [[], [None], ["1", "2"], ["2", "1"], None],
            [{}, {"street": ""}, {"town": ""}, None],
        ]
        return key, *self._mostly_stable(key, pools)
