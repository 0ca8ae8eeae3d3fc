"""Small sample feeds for tests. All names, addresses and corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from boardfoot.sources.feeds import SCHEMAS
from tests.support import write_feed_file

HUGE_ID = 2**40 + 7


def utc_datetime(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


EARLY = utc_datetime("2025-06-30 23:59:59.999999")
LATE = utc_datetime("2025-07-01")


def line(order_line_id: int, **changes: object) -> dict:
    """Build a valid order line with revenue 100 and cost 60, then apply the field overrides in `changes`."""
    return {
        "order_line_id": order_line_id,
        "order_date_key": 20250310,
        "ship_date_key": 20250310,
        "product_id": 101,
        "region_id": 1,
        "channel_id": 1,
        "mill_id": 1,
        "customer_id": 1,
        "qty": 10,
        "list_price": 12.0,
        "discount_pct": 0.1,
        "net_price": 10.0,
        "cogs": 6.0,
        "on_time_flag": 1,
        "landed_at": EARLY,
        **changes,
    }


def make_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def calendar_row(day: date) -> tuple:
    is_month_end = (day + timedelta(days=1)).day == 1
    return (
        make_date_key(day),
        day,
        day.year,
        (day.month + 2) // 3,
        day.month,
        day.day,
        is_month_end,
    )


DAYS = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(1100)]

DIMENSION_ROWS = {
    "dim_product": [
        (101, "OSB-0101", "OSB", "A", 5.0, EARLY),
        (102, "Plywood-0102", "Plywood", "B", 4.0, EARLY),
        (103, None, "OSB", "A", 5.0, EARLY),
        (104, "Lumber-0104", "OSB", "C", 0.0, LATE),
        (105, "", None, None, None, LATE),
        (106, "OSB-0106", "osb ", "a", -2.0, EARLY),
        (107, "OSB-0107", "OSB", "B", 3.0, EARLY),
        (108, None, "Glulam", "B", 9.0, LATE),
        (1234, "OSB-1234", "OSB", "A", 2.5, EARLY),
        (12345, "OSB-12345", "OSB", None, None, EARLY),
        (HUGE_ID, "OSB-0101", "Plywood", "A", 8.0, LATE),
    ],
    "dim_region": [
        (1, "Southeast", 1.0),
        (2, "Cañón Sur", None),
        (3, "Southeast", 1.1),
        (4, "southeast", 0.9),
    ],
    "dim_channel": [(1, "Contract"), (2, "Wholesale"), (3, "Online")],
    "dim_mill": [
        (1, "Aldermoss", "Varrow", 0.9),
        (2, "Cedarfen", None, None),
        (3, "Cedarfen", "Tarnis", 0.85),
        (4, "Érablemont", "Ostrel", 0.8),
        (5, "du Saulaie", "Ostrel", 0.88),
        (6, "Zellbrook", "Ostrel", 0.88),
    ],
    "dim_customer": [
        (1, "Ash & Oak", "Builder", EARLY),
        (1, "Ash & Oak", "Builder", EARLY),
        (1, 'Ash\t"Oak"', "Exporter", LATE),
        (2, "合板商会", "Lumberyard", EARLY),
        (2, None, None, LATE),
        (3, "x" * 2000, " builder", EARLY),
    ],
    "dim_calendar": [calendar_row(day) for day in DAYS if day != date(2025, 12, 24)],
}

PRICES = [
    ("OSB-0101", 12.0),
    ("OSB-0101", 12.0),
    ("OSB-0101", 15.0),
    ("OSB-0101", None),
    ("osb-0101", 99.0),
    ("Plywood-0102", 0.0),
    ("Lumber-0104", 7.0),
    ("OSB-1234", 20.0),
    (f"Plywood-{HUGE_ID}", 0.0),
    ("", 3.0),
    ("OSB-0106", None),
    (None, 5.0),
    (None, 5.0),
]

UNUSUAL_DATE_KEYS = [
    0,
    -1,
    250704,
    20240631,
    20230229,
    20251301,
    20251224,
    20221231,
    20260110,
    2**62,
    202501011,
]
BOUNDARY_DATE_KEYS = [
    20231231,
    20240101,
    20240229,
    20241231,
    20250101,
    20250701,
    20251002,
    20251003,
    20260101,
    20260102,
]

REQUEST_PARAMS = [
    '{"space_id": "sp-1"}',
    '{"space_id": "sp-1", "rating": "down"}',
    '{"rating": "down", "space_id": "sp-2", "question": "%s"}' % ("why " * 5000),
    '{"space_id": "sp-2", "rating": "Down"}',
    '{"space_id": "sp-1", "rating": "down", "question": "cut o',
    '{"space_id": "sp-1", "rating": "down"',
    '{"space_id": "sp-1"} trailing',
    "{'space_id': 'sp-1'}",
    '[{"space_id": "sp-1"}]',
    '{"space_id": 7, "rating": null}',
    '{"space_id": null, "nested": {"space_id": "sp-9"}}',
    "",
    None,
]


def write_dimensions(output_dir: Path) -> Path:
    for name, rows in DIMENSION_ROWS.items():
        write_feed_file(output_dir, name, rows)
    return output_dir


def write_empty_feeds(output_dir: Path) -> Path:
    for name in SCHEMAS:
        write_feed_file(output_dir, name, [])
    return output_dir


def write_edge_case_feeds(output_dir: Path, seed: int = 7) -> Path:
    """Write all feeds with many nulls, zeros, ties, duplicates, record versions, unknown IDs and boundary dates."""
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = [
        101,
        101,
        101,
        102,
        102,
        103,
        104,
        105,
        106,
        108,
        1234,
        12345,
        HUGE_ID,
        999,
        None,
    ]
    mill_ids = [1, 1, 2, 3, 4, 5, 41, None]
    landing_times = [
        utc_datetime("2024-02-29 23:30"),
        utc_datetime("2025-03-01 00:30"),
        EARLY,
        LATE,
        utc_datetime("2026-01-31"),
    ]

    def sample_date_key() -> int:
        return choice(
            [
                choice(UNUSUAL_DATE_KEYS),
                choice(BOUNDARY_DATE_KEYS),
                make_date_key(choice(DAYS[-65:])),
                *[make_date_key(choice(DAYS))] * 3,
            ]
        )

    def add_duplicates_and_shuffle(rows: list) -> list:
        rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    order_lines = add_duplicates_and_shuffle(
        [
            line(
                line_id,
                order_date_key=choice([None, *[sample_date_key()] * 15]),
                ship_date_key=choice([None, sample_date_key(), sample_date_key()]),
                product_id=choice(product_ids),
                region_id=choice([1, 1, 1, 2, 3, 4, 9, None]),
                channel_id=choice([1, 1, 2, 3, 7, None]),
                mill_id=choice(mill_ids),
                customer_id=choice([1, 2, 3, None, rng.randrange(60)]),
                qty=choice([1, 2, 10, 10, 40, 500] * 3 + [0, -3, None]),
                list_price=choice([12.0, 0.0, 8.5, None]),
                net_price=choice([10.0, 9.25, 0.0, 0.125] * 4 + [-1.0, None]),
                cogs=choice([6.0, 11.5, 0.0] * 5 + [-1.0, None]),
                on_time_flag=choice([0, 1, 1, 1, 2, None]),
                landed_at=landed_at,
            )
            for line_id in (-5, HUGE_ID, *range(1500))
            for landed_at in rng.sample(landing_times, choice([1, 1, 2, 3]))
        ]
    )
    resent_lines = [
        line(5000),
        line(5000, landed_at=LATE),
        line(5001, on_time_flag=2**35, landed_at=utc_datetime("2025-01-15")),
    ]
    write_feed_file(output_dir, "fact_sales", order_lines[::2], "part=0/deep")
    write_feed_file(output_dir, "fact_sales", order_lines[1::2] + resent_lines)

    def generate_mill_rows(*column_choices: list) -> list:
        return add_duplicates_and_shuffle(
            [
                (
                    sample_date_key(),
                    choice([*mill_ids, 6]),
                    choice(product_ids),
                    *map(choice, column_choices),
                )
                for _ in range(400)
            ]
        )

    write_feed_file(
        output_dir, "fact_inventory", generate_mill_rows([0, 5, 80, 300, -20, None])
    )
    write_feed_file(
        output_dir,
        "fact_production",
        generate_mill_rows(
            ["Early", "early ", None], [0, 90, 130, None], [0, 100, 120, None]
        ),
    )
    carriers = ["Röhl Freight", "RAIL", " rail", None]
    shipments = generate_mill_rows(
        carriers, [0.0, -2.5, 1.5, 3.0, 3.0, 400.25, None], [9.5, None]
    )
    write_feed_file(
        output_dir,
        "fact_logistics",
        [*shipments, (0, 1, 101, "Untimed", None, None), (0, 1, 101, "Once", 4.0, 1.0)],
    )

    def generate_audit_event(event_id: int) -> tuple:
        email = choice(
            [
                "ada@mills.invalid",
                " ADA@mills.invalid ",
                "\tada@mills.invalid",
                "bo@mills.invalid",
                None,
            ]
        )
        return (
            event_id,
            choice(
                [
                    utc_datetime("2025-12-28 23:59:59"),
                    utc_datetime("2025-12-29"),
                    utc_datetime("2026-01-01 12:00"),
                ]
            ),
            choice(
                ["assistant", "assistant", "dashboards", "Assistant", "catalog", None]
            ),
            choice(
                [
                    "ask_question",
                    "rate_answer",
                    "rate_answer",
                    "create_space",
                    "update_space",
                    "Ask_question",
                    None,
                ]
            ),
            choice(REQUEST_PARAMS),
            choice([None, *[{"email": email, "subject_name": None}] * 5]),
        )

    write_feed_file(
        output_dir,
        "audit_log",
        add_duplicates_and_shuffle(
            [generate_audit_event(event_id) for event_id in range(400)]
        ),
    )
    write_feed_file(output_dir, "price_list", PRICES)
    return write_dimensions(output_dir)
