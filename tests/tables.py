"""Builders for test input tables. All names and deliberately invalid values are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from viewmart.model import (
    AGE_RATINGS,
    DIM_DATE,
    DIM_DEVICE,
    DIM_TITLE,
    DIM_USER,
    EXPORTS,
    FACT_VIEW,
    PLANS,
    STAR_TABLES,
    SUBMISSIONS,
    WATCH_PROGRESS,
    Table,
)

RowsByTable = Mapping[Table, Sequence[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(table: Table, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, table: Table | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a table definition or a ``"name type, name type"`` schema string."""
    if isinstance(table, str):
        table = Table("rows", dict(column.split() for column in table.split(",")))
    return spark.createDataFrame(to_arrow(table, rows), table.ddl)


def write_input_tables(folder: Path, rows: RowsByTable) -> str:
    """Write all twelve input tables, empty where no rows are given."""
    folder.mkdir(exist_ok=True)
    for table in (*STAR_TABLES, *EXPORTS.values(), SUBMISSIONS, WATCH_PROGRESS):
        pq.write_table(
            to_arrow(table, rows.get(table, ())), folder / f"{table.name}.parquet"
        )
    return str(folder)


def append_feed_file(folder: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Write the rows to a new Parquet file in the feed's directory."""
    directory = folder / f"{table.name}.parquet"
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(table, rows),
        directory / f"{len(list(directory.iterdir())):03d}.parquet",
    )


def calendar_row(date_id: int, day: date) -> tuple:
    weekday = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")[
        day.weekday()
    ]
    return (
        date_id,
        day,
        weekday,
        day.month,
        day.year,
        (day.month + 2) // 3,
        int(day.isoweekday() > 5),
    )


def form(submission_id: int, day: str = "2026-01-02", **answers) -> tuple:
    """Build a valid form submission for user 1, with ``answers`` overriding the defaults."""
    defaults = {
        "user_id": 1,
        "title_id": 1,
        "device_id": 1,
        "minutes_watched": "30",
        "completed": "n",
    }
    fields = {
        "submission_id": submission_id,
        "submitted_at": datetime.fromisoformat(day),
        **defaults,
        **answers,
    }
    return tuple(fields.get(name) for name in SUBMISSIONS.columns)


def signup_form(submission_id: int, day: str = "2026-01-02", **answers) -> tuple:
    account = {
        "user_id": None,
        "user_name": " Noa ",
        "age": "30",
        "country": "Lumia\t",
        "plan": "free",
    }
    return form(submission_id, day, **account | answers)


# Small enough to check by hand. Covers ties, duplicate names, null ratings, and a user, title and device with no views.
HANDWRITTEN_ROWS = {
    DIM_USER: [
        (user_id, name, 30, "Lumia", plan, date(2025, 1, 1))
        for user_id, (name, plan) in enumerate(
            [
                ("Lia", "free"),
                ("Lia", "premium"),
                ("Rui", "premium"),
                ("Teo", "basico"),
                ("Zoe", "free"),
            ],
            1,
        )
    ],
    DIM_TITLE: [
        (1, "Alfa", "filme", "Ação", 2020, 100, "14"),
        (2, "Alfa", "serie", "Drama", 2020, 40, "L"),
        (3, "Último", "filme", "Ação", 2020, 90, "10"),
        (4, "Zeta", "serie", "Ação", 2020, 30, "18"),
    ],
    DIM_DEVICE: [
        (1, "Celular", "Alpha"),
        (2, "Celular", "Beta"),
        (3, "Console", "Gamma"),
        (4, "Tablet", "Alpha"),
    ],
    DIM_DATE: [
        calendar_row(date_id, date.fromisoformat(day))
        for date_id, day in enumerate(
            ["2025-12-31", "2026-01-02", "2026-01-03", "2026-01-04", "2026-04-01"], 1
        )
    ],
    FACT_VIEW: [
        (1, 1, 1, 1, 1, 100, 1, 5),
        (2, 1, 2, 2, 3, 20, 0, None),
        (3, 2, 1, 1, 2, 60, 0, 4),
        (4, 2, 3, 3, 4, 30, 0, 3),
        (5, 3, 2, 2, 3, 90, 1, 2),
        (6, 4, 1, 3, 5, 60, 0, 4),
        (7, 4, 3, 1, 5, 0, 0, None),
    ],
}

_NO_BREAK = "\N{NO-BREAK SPACE}"
_EM_SPACE = "\N{EM SPACE}"
_ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
_ACUTE = "\N{COMBINING ACUTE ACCENT}"
_TILDE = "\N{COMBINING TILDE}"
_TEXTS = (
    "Lia",
    "Lia",
    "",
    "Zed",
    "Ébano",
    'O\'Hara "Jr" \\',
    "two\nlines",
    "🌟",
    "\N{FULLWIDTH TILDE}",
    "x" * 3000,
)
_GENRES = (
    "Drama",
    "Drama",
    "drama",
    " Drama ",
    "Épico",
    f"E{_ACUTE}pico",
    "",
    "all",
    "it's ${a}",
)
_COUNTRIES = ("Lúmia", " LÚMIA\t", f"Lu{_ACUTE}mia{_NO_BREAK}", "Lumia", "", "  ")
_INVALID_WORDS = (
    None,
    "",
    "y",
    "si m",
    f"na{_TILDE}o",
    "\N{LATIN SMALL LETTER LONG S}",
)
_INVALID_NUMBERS = (
    None,
    "",
    "+3",
    "-1",
    "4.0",
    "٣",
    "４",
    "1 2",
    "x",
    "9" * 30,
    "2147483648",
    f"3{_ZERO_WIDTH}",
    "1e1",
)


def generate_dirty_rows() -> dict[Table, list[tuple]]:
    """Generate all twelve tables with every expected edge case and hot keys covering a third of the rows."""
    rng = random.Random(7)
    star = _generate_dirty_star(rng)
    exports = {
        export: _generate_dirty_export(rng, table, star[table])
        for table, export in EXPORTS.items()
    }
    ids = {table: [row[0] for row in rows] for table, rows in star.items()}
    return {
        **star,
        **exports,
        SUBMISSIONS: _generate_dirty_forms(rng, ids),
        WATCH_PROGRESS: _generate_dirty_reports(rng, ids),
    }


def _generate_dirty_star(rng: random.Random) -> dict[Table, list[tuple]]:
    choice = rng.choice
    days = [
        day
        for offset in range(400)
        if (day := date(2024, 12, 1) + timedelta(offset)).month != 3 and offset % 17
    ]
    days[5], days[-1] = days[-1], days[5]
    user_ids = [-70, 0, *range(3, 120, 3), 2**40]
    title_ids = [-2, 0, *range(5, 150, 5), 2**41]
    ages = (0, 9, 10, 13, 17, 18, 40, 999)
    views = []
    for view_id in range(2, 2400, 2):
        foreign_keys = (
            3 if rng.random() < 0.4 else choice([*user_ids[:-4], 2**40, 1000]),
            5 if rng.random() < 0.4 else choice([*title_ids[:-3], 2**41, 1001]),
            choice((1, 1, 1, 2, 3, 5, 8, 9, 99)),
            choice([*range(3, len(days) + 1), *[5000] * 5]),
        )
        measures = (
            choice((0, 3, 9, 27, 30, 45, 90, 100, 2**31 - 1)),
            choice((0, 1)),
            choice((None, 1, 4, 5)),
        )
        views.append(
            (
                view_id,
                *(
                    (6, 10, 2, 40, 30, 0, None)
                    if rng.random() < 0.3
                    else foreign_keys + measures
                ),
            )
        )
    rng.shuffle(views)
    return {
        DIM_USER: [
            (
                key,
                choice(_TEXTS),
                choice(ages),
                choice(_COUNTRIES),
                choice(PLANS),
                choice(days),
            )
            for key in user_ids
        ],
        DIM_TITLE: [
            (
                key,
                choice(_TEXTS),
                choice(("filme", "serie")),
                choice(_GENRES),
                choice((1990, 2025)),
            )
            + (choice((1, 30, 31, 100, 2**31 - 1)), choice(AGE_RATINGS))
            for key in title_ids
        ],
        DIM_DEVICE: [
            (key, choice(("TV", "tv", "Óculos", "")), choice(("A", "")))
            for key in (1, 2, 3, 5, 8, 9, 12)
        ],
        DIM_DATE: [calendar_row(date_id, day) for date_id, day in enumerate(days, 1)],
        FACT_VIEW: views,
    }


def _generate_dirty_export(
    rng: random.Random, table: Table, rows: list[tuple]
) -> list[tuple]:
    """Build export lines from the rows, adding nulls, corrupt values, duplicate IDs and a hot ID on a third of them."""
    corrupt_values = {
        "int": [-1, 0, 2, 6],
        "string": ["Free", " serie", "", "11"],
        "date": [date(2025, 1, 5)],
        "bigint": [1002],
    }
    lines = [list(row) for row in (*rows, *rng.choices(rows, k=len(rows) // 4))]
    lines += [[rows[2][0], *row[1:]] for row in rng.choices(rows, k=len(rows) // 2)]
    for line in lines:
        for index, dtype in enumerate(table.columns.values()):
            if rng.random() < 0.04:
                line[index] = rng.choice((None, *corrupt_values[dtype]))
    numbered = [(3 * i, *line) for i, line in enumerate(lines)]
    return rng.sample(numbered, len(numbered))


def _random_feed_ids(
    rng: random.Random, ids: dict[Table, list[int]]
) -> list[int | None]:
    """Return random user, title and device IDs. Unknown IDs include the next one to be assigned."""
    return [
        rng.choice(
            (
                None,
                max(known_ids) + 1,
                *[known_ids[2]] * 6,
                *rng.choices(known_ids, k=8),
            )
        )
        for known_ids in (ids[DIM_USER], ids[DIM_TITLE], ids[DIM_DEVICE])
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(
        (
            "2025-03-09",
            "2025-12-30",
            "2025-12-31",
            "2025-12-31",
            "2026-01-06",
            "2026-01-20",
        )
    )
    return datetime.fromisoformat(day) + timedelta(
        minutes=30 * rng.randrange(48), microseconds=rng.choice((0, 0, 1))
    )


def _with_redeliveries(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=40) + [rows[7]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_dirty_forms(
    rng: random.Random, ids: dict[Table, list[int]]
) -> list[tuple]:
    def random_answer(
        valid: Sequence[str], invalid: Sequence[str | None]
    ) -> str | None:
        text = rng.choice(invalid if rng.random() < 0.12 else valid)
        return text and rng.choice(("", "", " ", "\t", _EM_SPACE)) + text + rng.choice(
            ("", "", "\r\n", _NO_BREAK)
        )

    forms = []
    for submission_id in range(1, 1200, 3):
        user_id, title_id, device_id = _random_feed_ids(rng, ids)
        account = (
            None if rng.random() < 0.3 else user_id,
            random_answer(_TEXTS, [None]),
            random_answer(("0", "007", "120"), ("121", *_INVALID_NUMBERS)),
            random_answer(_COUNTRIES, [None]),
            random_answer(PLANS, (None, "Free", "gold")),
        )
        view = (
            random_answer(
                ("1", "45", "0" * 30 + "9", "2147483647"), ("0", *_INVALID_NUMBERS)
            ),
            random_answer(("s", "SIM", "n", "Nao", "NÃO"), _INVALID_WORDS),
            random_answer(("", " ", "1", "05"), ("0", "6", *_INVALID_NUMBERS)),
        )
        forms.append(
            (
                submission_id,
                _random_timestamp(rng),
                *account,
                title_id,
                device_id,
                *view,
            )
        )
    return _with_redeliveries(rng, forms)


def _generate_dirty_reports(
    rng: random.Random, ids: dict[Table, list[int]]
) -> list[tuple]:
    fractions = (
        None,
        float("nan"),
        float("inf"),
        -0.1,
        0.0,
        0.001,
        0.29,
        0.5,
        0.9,
        0.9,
        0.905,
        1.0,
        1.5,
    )
    reports = [
        (
            report_id,
            _random_timestamp(rng),
            *_random_feed_ids(rng, ids),
            rng.choice(fractions),
        )
        for report_id in range(1, 1000, 2)
    ]
    return _with_redeliveries(rng, reports)
