"""A small random catalog of edge cases: nulls, ties, duplicates, boundary values and hot keys.

All values are synthetic, and many are intentionally malformed.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import entry

TENANTS = [201, 202, 203, 204]
BRANCHES = {1001: 201, 1002: 201, 1003: 202, 1004: 203, 1005: 203, 1006: 204}
IRREGULAR_ORGANIZATIONS = {1010: 1001, 1011: 1010, 1020: 999, 1021: None, 1022: 1022}
CYCLIC_ORGANIZATIONS = {1030: 1031, 1031: 1032, 1032: 1030, 1033: 1030}
BIBS, ITEMS = 260, 900
STATUSES = [1, 1, 1, 2, 2, 6, 7, 8, 9, 10, 11, 11, 13, 16, 20, 21, 99]
HOT_BIB = HOT_ITEM = 1

ONE_MICROSECOND = timedelta(microseconds=1)
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 10),
    datetime(2025, 3, 11),
    datetime(2025, 3, 5),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 30),
    datetime(2025, 2, 7, 2, 30),
    datetime(2025, 2, 10, 3),
    datetime(2025, 3, 12, 3),
    datetime(2025, 1, 1),
    datetime(1970, 1, 1),
]
CONTROL_NUMBER_TEMPLATES = 8 * ["(OCoLC){}"] + [
    "(ocolc){}",
    "(OCOLC) +00{} ",
    "(OCoLC)-{}",
    "(OCoLC)0",
    "(OCoLC)ocm{}",
    "\tON0{}.\u00a0",
    "(OCoLC){}\n",
    " (OCoLC){}",
    "(OCoLC){}.5",
    "(OCoLC){}0000000000000000000",
    "(OCoLC)٤٢",
    "(OCoLC)  ",
    "(DLC){}",
    "{}",
    "  ",
    "",
]
FEED_LINE_TEMPLATES = 12 * [",(OCoLC){}"] + [
    ",(OCoLC)00{}",
    ",(OCoLC)-{}",
    ",(ocolc){}",
    ",(OCoLC){}\n",
    ",(OC",
]


class _RandomDataGenerator(random.Random):
    def or_null(self, value, null_probability=0.06):
        return None if self.random() < null_probability else value

    def key(self, hot_key: int, limit: int) -> int:
        """Return ``hot_key`` a third of the time, otherwise a random id that may not exist."""
        return (
            hot_key
            if self.random() < 1 / 3
            else self.randrange(-2, limit + limit // 20)
        )

    def moment(self) -> datetime:
        if self.random() < 0.6:
            return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(
                [
                    -ONE_MICROSECOND,
                    0 * ONE_MICROSECOND,
                    0 * ONE_MICROSECOND,
                    ONE_MICROSECOND,
                ]
            )
        return datetime(2025, 3, 14) - timedelta(minutes=30 * self.randrange(48 * 45))

    def status(self) -> int | None:
        return self.or_null(self.choice(STATUSES))

    def branch(self) -> int | None:
        return self.or_null(
            self.choice([*6 * list(BRANCHES), 201, 1011, 1020, 1021, 1030, 7777])
        )

    def number(self, templates: list[str]) -> str | None:
        return self.or_null(self.choice(templates).format(self.randrange(850, 1250)))

    def item_columns(self) -> tuple:
        return (
            self.or_null(self.key(HOT_BIB, BIBS)),
            self.branch(),
            self.status(),
            self.or_null(self.choice([1, 1, 1, 1, 2, 5, 5, 8])),
            self.or_null(self.random() < 0.15),
            self.or_null(self.moment()),
            self.or_null(self.moment()),
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    parents = {
        1: None,
        **dict.fromkeys(TENANTS, 1),
        **BRANCHES,
        **IRREGULAR_ORGANIZATIONS,
        **CYCLIC_ORGANIZATIONS,
    }
    titles = ["Plain", 'With, "commas"', "Two\r\nlines", "", " Ünï "]
    return {
        "organizations": list(parents.items()),
        "item_statuses": [
            (code, rng.or_null(f"Status {code}")) for code in range(1, 22)
        ],
        "record_statuses": [(1, "Final"), (2, None), (4, " Deleted"), (5, "DELETED  ")],
        "bibs": [
            (
                bib_id,
                rng.or_null(rng.choice(titles)),
                None,
                2000,
                rng.choice(["a", "A", None]),
            )
            for bib_id in range(-2, BIBS)
        ],
        "control_numbers": rng.with_copies(
            [_make_control_number_row(rng) for _ in range(800)]
        ),
        "item_records": [(item_id, *rng.item_columns()) for item_id in range(ITEMS)],
        "item_history": rng.with_copies(
            [_make_history_row(rng, history_id) for history_id in range(3000)]
        ),
        "item_changes": rng.with_copies(
            [_make_change_row(rng, change_id) for change_id in range(600)]
        ),
        "feed_archive": rng.with_copies([_make_archive_row(rng) for _ in range(2500)]),
        "library_settings": _settings(),
        "settings_files": [
            ("a.json", '[{"tenant_key": 1}]'),
            ("b.json", None),
            ("c.json", "["),
        ],
    }


def _make_control_number_row(rng: _RandomDataGenerator) -> tuple:
    return rng.or_null(rng.randrange(-2, BIBS + 9)), rng.number(
        CONTROL_NUMBER_TEMPLATES
    )


def _make_history_row(rng: _RandomDataGenerator, history_id: int) -> tuple:
    changed_at = rng.moment()
    loaded_at = max(changed_at, rng.moment()) if rng.random() < 0.4 else changed_at
    item_id = rng.or_null(rng.key(HOT_ITEM, ITEMS))
    statuses = rng.status(), rng.status()
    return (
        history_id,
        item_id,
        rng.branch(),
        *statuses,
        rng.or_null(changed_at),
        loaded_at,
    )


def _make_change_row(rng: _RandomDataGenerator, change_id: int) -> tuple:
    change_type = rng.choice(["insert", "update", "update", "purge", "PURGE"])
    changed_at, loaded_at = (
        datetime(2025, 3, 12, rng.randrange(4, 24)) for _ in range(2)
    )
    return (
        change_id,
        rng.key(HOT_ITEM, ITEMS),
        change_type,
        changed_at,
        loaded_at,
        *rng.item_columns(),
    )


def _make_archive_row(rng: _RandomDataGenerator) -> tuple:
    tenant_id, days_back = rng.choice(
        [
            (201, [1, 2, 3, 7, 8, 20]),
            (202, [6, 7, 9, 12]),
            (204, [-4, 0, 2]),
            (555, [3]),
        ]
    )
    run_date = date(2025, 3, 12) - timedelta(days=rng.choice(days_back))
    operation = rng.choice(6 * ["ADD"] + 4 * ["DELETE"] + ["add"])
    return (
        tenant_id,
        run_date,
        operation,
        rng.choice(["c1", "C1"]),
        rng.number(FEED_LINE_TEMPLATES),
    )


def _settings() -> list[dict]:
    return [
        entry(1, "201", file_prefix="zürö 50%=#[a]{b},c"),
        entry(
            2,
            " +0202 ",
            add_collection_id="_hidden",
            delete_collection_id=".",
            remote_dir="/",
        ),
        entry(3, "203", remote_dir="in/../out"),
        entry(
            4, "203", file_prefix="second", delete_collection_id=None, remote_dir=" "
        ),
        entry(
            5, "204", file_prefix="second", add_collection_id="9203", sftp_password=""
        ),
        entry(6, "204", file_prefix="a/b"),
        entry(7, "999", tenant_name=""),
        entry(8, "2147483648"),
        entry(
            9, "201\n", file_prefix="x", add_collection_id="1", delete_collection_id="2"
        ),
        entry(10, None),
        entry(11, "777", tenant_name=" ", remote_dir=None),
        entry(12, "778", file_prefix="é" * 93),
        entry(13, "779", file_prefix="é" * 93 + "x"),
    ]
