"""Generate small test datasets. All names, amounts and corrupted text are synthetic.

The messy dataset samples each field from a short list of edge-case values to cover many combinations of nulls,
ties, duplicates and boundary values.
"""

import csv
import io
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.plans.catalog.tracks import RAW_TRACK_SCHEMA
from tests.support import build_arrow_table

SCHEMAS = {
    "loan_orders": "order_id long, created_at timestamp_ntz, put_at timestamp_ntz, closed_at timestamp_ntz, "
    "issued_sum decimal(18,2)",
    "loan_plan": "order_id long, plan_at timestamp_ntz, plan_sum_total decimal(18,2)",
    "loan_payments": "order_id long, paid_at timestamp_ntz, paid_sum decimal(18,2), loaded_at timestamp_ntz",
    "loan_payment_journal": "payment_id long, order_id long, paid_at timestamp_ntz, paid_sum decimal(18,2), "
    "reverses_id long",
    "loan_order_updates": "update_id long, order_id long, exported_at timestamp_ntz, created_at timestamp_ntz, "
    "put_at timestamp_ntz, closed_at timestamp_ntz, issued_sum decimal(18,2)",
    "loan_unit_reports": "order_id long, reported_at timestamp_ntz",
    "loan_files": "file_id long, folder string, file_name string, file_text string",
    "ledger_rows": "row_id long, sheet_id long, client_id long, deal_sum decimal(18,2), status string, sale string, "
    "new_current string, unnamed_5 string, document_state string, receiving_date timestamp_ntz, unnamed_8 string",
    "ledger_workbooks": "file_id long, branch_code string, sent_at timestamp_ntz, file_bytes binary",
    "track_catalog": StructType([StructField("row_id", LongType()), *RAW_TRACK_SCHEMA]),
    "track_files": "file_id long, file_name string, file_text string",
    "title_stopwords": "word string",
}
# Far exceeds the maximum file name length.
LONG_NAME = "Северо-Западный филиал " * 15


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows in random order for every table except ``ledger_workbooks``."""
    rng = random.Random(seed)
    tables = {
        **_generate_loan_tables(rng),
        "ledger_rows": _generate_ledger_rows(rng),
        **_generate_track_tables(rng),
    }
    tables["loan_payment_journal"] = _generate_payment_journal(
        rng, tables["loan_payments"]
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_loan_tables(rng: random.Random) -> dict[str, list[tuple]]:
    # DST transitions in the test session's time zone: 13 March 02:30 doesn't exist and 6 November 01:30 is ambiguous.
    edge_timestamps = [
        "2022-03-13 02:30",
        "2022-11-06 01:30",
        "2022-11-09",
        "2022-12-08 23:59:59",
        "2022-12-09",
        "2023-01-31",
    ]

    def pick_timestamp() -> datetime | None:
        typical_timestamp = datetime(2022, 9, 26) + timedelta(
            days=6 * rng.randrange(13), hours=rng.choice([0, 0, 0, 9, 23])
        )
        return rng.choices(
            [
                typical_timestamp,
                datetime.fromisoformat(rng.choice(edge_timestamps)),
                None,
            ],
            [16, 3, 1],
        )[0]

    def pick_order_id() -> int:
        return rng.choice(
            [
                1,
                1,
                rng.randint(2, 24),
                rng.randint(2, 24),
                rng.randint(2, 24),
                rng.randint(2, 24),
            ]
        )

    def generate_order_state() -> tuple:
        issued_sum = rng.choice([None, 0, 2, 100, 200, 250])
        return (
            pick_timestamp(),
            rng.choice([pick_timestamp(), datetime(2022, 3, 1)]),
            rng.choice([None, pick_timestamp()]),
            issued_sum,
        )

    def generate_payment() -> tuple:
        paid_at = pick_timestamp()
        load_delay = timedelta(hours=rng.choice([-3000, 0, 1, 72, 72.001, 400]))
        amount = rng.choice([None, 0, -100, 50, 50, "99.98", "99.99", 100])
        return (
            rng.choices([pick_order_id(), None], [20, 1])[0],
            paid_at,
            amount,
            (paid_at or datetime(2022, 12, 1)) + load_delay,
        )

    def generate_update(update_id: int) -> tuple:
        return (
            update_id,
            pick_order_id(),
            datetime(2022, 12, rng.randint(10, 14), 2),
            *generate_order_state(),
        )

    totals = [None, "0.50", 100, 200, 300, 350, 500, 9850, 10_000, 30_000]
    orders = [(order_id, *generate_order_state()) for order_id in range(1, 21)]
    plan = [(pick_order_id(), pick_timestamp(), rng.choice(totals)) for _ in range(180)]
    payments = [generate_payment() for _ in range(110)]
    redelivered = [
        (*row[:3], row[3] + timedelta(hours=rng.choice([0, 2, 3000])))
        for row in payments[:25]
    ]
    updates = [generate_update(update_id) for update_id in range(30)]

    def build_csv(rows: Iterable[tuple]) -> str:
        dirty_values = [
            "-7",
            "нет",
            "1 200.5",
            " 5",
            "0.28999999999999998",
            "2.675",
            "2022-02-30",
            "2022-10-02T09:00:00",
            "1.",
        ]
        records = [
            [
                rng.choices(
                    ["" if v is None else str(v), rng.choice(dirty_values)], [25, 1]
                )[0]
                for v in r
            ]
            for r in rows
        ]
        return _build_malformed_file(rng, [",".join(fields) for fields in records])

    exports = [
        (
            "north",
            "orders.csv",
            build_csv(
                [
                    ("order_id", "created_at", "put_at", "closed_at", "issued_sum"),
                    *orders,
                ]
            ),
        ),
        (
            "north",
            "plan.csv",
            build_csv([("order_id", "plan_at", "plan_sum_total"), *plan[:100]]),
        ),
        ("north", "plan.csv", build_csv(plan[100:])),
        (
            "north",
            "payments.csv",
            build_csv(
                [("order_id", "paid_at", "paid_sum"), *[row[:3] for row in payments]]
            ),
        ),
        (
            "_a b/../c+%",
            "orders.csv",
            "\n"
            + build_csv(
                [(order_id, *generate_order_state()) for order_id in range(1, 6)]
            ),
        ),
        (
            "",
            "payments.csv",
            "order_id,paid_at,paid_sum\n3,2022-10-02,1\n   \n4,2022-10-02,1\r5,2022-10-02,1",
        ),
        (LONG_NAME, "plan.csv", "header\n5,2022-10-02,70\n5,never,70\n"),
        (LONG_NAME + "2", "plan.csv", "header\n6,2022-10-02,80\n"),
        ("south", "plan.csv", ""),
        ("south", "notes.csv", "a,,c\n1,,1234567890123456789\n-2,,3\n"),
    ]
    return {
        "loan_orders": orders,
        "loan_plan": plan + plan[:15],
        "loan_payments": payments + redelivered,
        "loan_order_updates": updates + updates[:5],
        "loan_unit_reports": [
            (1, None),
            (1, pick_timestamp()),
            (3, pick_timestamp()),
            (99, pick_timestamp()),
        ],
        "loan_files": [(file_id, *file) for file_id, file in enumerate(exports)],
    }


def _generate_payment_journal(rng: random.Random, payments: list[tuple]) -> list[tuple]:
    """Assign payment IDs and append valid, duplicate and invalid reversals that reference the first payments."""
    rows = [
        (payment_id, *row[:3], rng.choice([None, None, 3]))
        for payment_id, row in enumerate(payments)
    ]
    for payment_id in range(len(rows), len(rows) + 80):
        original_id, order_id, paid_at, paid_sum, _ = rng.choice(rows[:40])
        reversed_at = paid_at and paid_at + timedelta(
            hours=rng.choice([-1, 0, 0, 2, 50])
        )
        valid_fields = (
            order_id,
            reversed_at,
            f"-{paid_sum}".replace("--", "-") if paid_sum else -5,
            original_id,
        )
        invalid_fields = (
            rng.choice([None, 2]),
            None,
            -1,
            rng.choice([None, 9999, payment_id]),
        )
        rows.append(
            (
                payment_id,
                *[
                    rng.choices(candidates, [8, 1])[0]
                    for candidates in zip(valid_fields, invalid_fields)
                ],
            )
        )
    return rows + rows[::7]


def _build_malformed_file(rng: random.Random, lines: list[str]) -> str:
    """Join ``lines`` into CSV text. A few lines after the first are blanked, lose a field or gain an extra field."""
    body = [
        rng.choices([line, "", line.rpartition(",")[0], line + ",7"], [30, 1, 1, 1])[0]
        for line in lines[1:]
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join([lines[0], *body])
        + rng.choice(["", line_ending])
    )


def _generate_ledger_rows(rng: random.Random) -> list[tuple]:
    valid_headings = [
        "Декабрь 2020",
        "Февраль 2021",
        "Июнь 2021",
        "июнь 2021",
        "ИЮЛЬ 2021",
        "Сентябрь 2021",
        "Октябрь 2021",
    ]
    headings = valid_headings * 3 + [
        "Июль 2022",
        "Июль",
        "Июль 21",
        "Июль  2021",
        "Июль 2021\n",
        "Итого 2021",
    ]
    statuses = [
        "ОПЛАЧЕНО",
        "ОПЛАЧЕНО",
        "ОПЛАЧЕНО",
        "ПРОСРОЧЕНО",
        "ВНУТРЕННИЙ",
        "Просрочено",
        "OПЛAЧEHO ",
        None,
    ]
    receiving_dates = [
        None,
        "2021-03-14 02:30",
        "2021-05-31",
        "2021-06-15",
        "2021-06-30 23:59:59.5",
        "2021-07-01",
    ]
    receiving_dates += ["2021-07-01 00:00:01", "2021-07-02", "2022-06-15"]

    def generate_cells() -> tuple:
        deal = (
            rng.choice([None, 1, 1, 2, 3, 70_000]),
            rng.choice([None, 0, -500, "0.01", 10_000, "10000.01", 25_000]),
            rng.choice(statuses),
            rng.choice([None, "-", "Ёлкина", "Яров", "Яров", "Яров "]),
            rng.choice([None, "новая", "новая", "текущая", "текущая", "Текущая "]),
            None,
            rng.choice([None, "оригинал", "оригинал", "оригинал", "скан", ""]),
            rng.choice(receiving_dates),
        )
        remark = (
            None,
            None,
            rng.choice([None, "Июль 2021"]),
            None,
            None,
            None,
            None,
            None,
            "see below",
        )
        return rng.choices(
            [deal, (None, None, rng.choice(headings)), remark, ()], [40, 6, 1, 1]
        )[0]

    rows, row_id = [], -20
    for sheet_id, row_count in [(7, 330), (2, 80), (3, 8), (9, 2)]:
        last_cells = ()
        for _ in range(row_count):
            row_id += rng.choice([1, 1, 2, 40_000])
            last_cells = rng.choices([generate_cells(), last_cells], [12, 1])[0]
            rows.append((row_id, sheet_id, *last_cells))
    return rows


def _generate_track_tables(rng: random.Random) -> dict[str, list[tuple]]:
    title_words = [
        "Blue Moon",
        "blue moons",
        "BLUE Remix MOON",
        "Night",
        "nights",
        "Kiss",
        "kis",
        "The",
        "its",
        "Don't",
    ]
    title_words += [
        "REMIX",
        "(feat. Zoë)",
        "La La La",
        "夜",
        "a\u00a0b",
        '12" "mix',
        "S",
        "ss",
        "Thes",
    ]
    artist_names = [
        "Ann",
        "Ann",
        "Bo",
        " Bo ",
        "ann",
        "Émile",
        "Cy & Di",
        "",
        "😀",
        "ｚ",
    ]
    raw_counts = [
        None,
        "",
        "7",
        " 1,021 ",
        "2 048",
        "-",
        "1.2E+09",
        "NaN",
        "+.5",
        "5\n",
        "٣",
    ]

    def pick_or_null(*values: int) -> int | None:
        return rng.choices([rng.choice(values), None], [20, 1])[0]

    def generate_track() -> tuple:
        chain_index = rng.randrange(40)
        credits = [
            ",".join(rng.choices(artist_names, k=rng.randint(1, 3))),
            f"Link {chain_index}, Link {chain_index + 1}",
            "Solo",
            None,
        ]
        return (
            rng.choices(
                [" ".join(rng.choices(title_words, k=rng.randint(0, 5))), None], [15, 1]
            )[0],
            rng.choices(credits, [10, 8, 1, 1])[0],
            pick_or_null(1, 2, 3, 4, 10),
            pick_or_null(1930, 1959, 1960, 2022, 2022, 2024),
            pick_or_null(1, 2, 2, 13),
            pick_or_null(*range(14, 32)),
            pick_or_null(-1, 0, 10, 10, 500, 9000),
            pick_or_null(0, 1, 2),
            rng.choice(
                [
                    str(rng.randrange(5) * 10**9),
                    f" {rng.randrange(10**6)} ",
                    rng.choice(raw_counts),
                ]
            ),
            pick_or_null(5),
            None,
            rng.choice(raw_counts),
            pick_or_null(0, 1),
            rng.choice(raw_counts),
            pick_or_null(60, 70, 130, 200),
            rng.choice([None, "C#", "c#", "A"]),
            rng.choice([None, "Major", "Minor"]),
            *[pick_or_null(0, 10, 20, 33, 60, 100) for _ in range(5)],
            pick_or_null(0, 0, 0, 1),
            pick_or_null(4),
        )

    def build_csv(tracks: list[tuple]) -> str:
        lines = ["track_name,artist(s)_name,energy_%"]
        for row in tracks:
            buffer = io.StringIO()
            csv.writer(
                buffer,
                lineterminator="",
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            ).writerow(row)
            lines.append(
                rng.choices(["", '"'], [30, 1])[0]
                + buffer.getvalue().replace(",130,", ",fast,")
            )
        return _build_malformed_file(rng, lines)

    tracks = [generate_track() for _ in range(160)]
    return {
        "track_catalog": [
            (3 * row_id, *row)
            for row_id, row in enumerate(tracks + tracks[:4] + tracks[:1] * 20, -2)
        ],
        "track_files": [
            (1, "a.csv", build_csv(tracks[:90])),
            (-2, "a.csv", build_csv(tracks[90:])),
            (3, "b.txt", ""),
        ],
        "title_stopwords": [("the",), ("its",), ("dont",)],
    }
