"""Small edge-case input tables with ties, nulls, duplicates, skewed keys and boundary dates.

All data here, including the malformed lines, is synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import UTC, date, datetime
from pathlib import Path

from tallywright.sources import schemas
from tallywright.sources.schemas import TableSpec
from tests.support import append_parquet_file

DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-01-31 2023-02-01 2023-02-28 2023-05-15 2023-12-31 2024-01-01 2024-01-31 2024-02-29 "
        "2024-03-03 2024-03-04 2024-06-30 2024-07-01 2024-11-30 2024-12-31 2025-01-01 2025-02-10"
    ).split()
]
CUSTOMER_IDS = [f"c{i}" for i in range(38)] + ["C1", "é", "～", "😀"]

_ACCOUNT_COLUMN_VALUES = {
    "signup_date": DAYS[2:],
    "plan": ["Solo", "Solo", "solo", "Enterprise", "", None],
    "acquisition_channel": ["Sales-led", "Web", None],
    "mrr": [0.1, 0.2, 0.7, 0.0, 499.99, None],
    "avg_logins_per_month": [0.0, 2.9, 3.0, 3.3, 60.0, None],
    "support_tickets_opened": [0, 0, 1, 3, 40, None],
    "nps_score": [-100.0, -1.0, 0.0, 55.0, None, None],
    "churn_date": DAYS + [None] * 10,
    "is_churned": [True, False],
}

# Table name -> (number of rows to generate, candidate values for each column).
_TABLE_GENERATION_SPECS = {
    schemas.CUSTOMERS.name: (
        len(CUSTOMER_IDS),
        {
            "signup_date": DAYS,
            "country": [
                "UK",
                "uk",
                "united kingdom",
                "USA",
                "USA ",
                "United States",
                "",
                None,
            ],
            "age": [18.0, 31.0, 44.0, None],
            "acquisition_channel": ["Ads", ' a "b", c\\', "two\nlines", "", None],
        },
    ),
    schemas.ORDERS.name: (
        260,
        {
            "order_id": [f"o{i}" for i in range(200)],
            "customer_id": CUSTOMER_IDS[3:] + ["c5"] * 20 + ["stranger", None, None],
            "order_date": DAYS,
            "product_category": ["Pets"] * 4
            + ["pets", "Pets ", 'Vinyl 12"', "手芸", "", None],
            "unit_price": [10.0, 11.0, 12.0, 12.5, 13.0] * 3
            + [0.0, -4.0, 19.0, 1000.0, None],
            "quantity": [1, 1, 1, 1, 2, 2, 0, -1, None],
            "discount_pct": [0.0, 0.0, 0.25, 0.5, 1.0, 1.5, -0.5, None],
        },
    ),
    schemas.CAMPAIGN_DAYS.name: (
        120,
        {
            "campaign_id": list(range(30)),
            "report_date": DAYS,
            "channel": ["Search"] * 8 + ["search", "Mail", "Mail", "Télé", "", None],
            "spend": [0.0, 10.0, 20.0, 20.0, 45.5, 300.0, None],
            "impressions": [0, 5, 1000, None],
            "clicks": [0, 10, 40, None],
            "conversions": [0, 0, 3, 20, None],
            "revenue": [0.0, 20.0, 40.0, 910.0, None],
        },
    ),
    schemas.EXPERIMENT.name: (
        90,
        {
            "arm": ["control"] * 5 + ["treatment"] * 5 + ["Control", "holdout"],
            "converted": [0, 0, 1],
            "device": ["phone"] * 20
            + ["laptop"] * 12
            + ["Phone", "tv", "watch", "", None],
            "session_duration_sec": [0.0, 12.5, 30.0, 41.0, 9000.0, None],
        },
    ),
    schemas.EVENTS.name: (
        120,
        {
            "event_id": list(range(8)),
            "ts": [datetime(2024, 1, day, tzinfo=UTC) for day in range(1, 9)] + [None],
            "user_id": [1, 1, 1, 1, 2, 3, 4, 5, 6, None],
            "event_type": ["purchase"] * 3
            + ["view", "ad", "Purchase", "(direct)", "error", None],
            "value": [0.0, 10.0, 25.5, -3.0, None],
            "props": ["{}", None],
        },
    ),
    schemas.EMPLOYEES.name: (
        120,
        {
            "age": [21, 35, 59, None],
            "department": ["Sales"] * 20
            + ["Légal"] * 9
            + ["sales", "Board", "", None, None],
            "job_level": [1, 2, 4, 5, 6],
            "monthly_income": [0.0, 2100.0, 3000.0, 4200.5, 12000.0],
            "years_at_company": [0, 1, 2, 10],
            "years_since_last_promotion": [0, 4, 5],
            "distance_from_home_km": [1.1, 19.9, 20.0, 75.0, None],
            "overtime": ["Yes", "No", "No", None],
            "job_satisfaction": [1.0, 2.0, 3.0, 4.0, None],
            "work_life_balance": [1, 2, 3, 4],
            "environment_satisfaction": [3],
            "performance_rating": [3, 4, None],
            "training_times_last_year": [0, 2, 6],
            "attrition": ["Yes"] * 3 + ["No"] * 6 + [None],
        },
    ),
    schemas.SUBSCRIPTIONS.name: (90, _ACCOUNT_COLUMN_VALUES),
    schemas.SUBSCRIPTION_UPDATES.name: (
        120,
        {
            "changed_at": [
                datetime(2025, month, 1, 23, 30, tzinfo=UTC) for month in (1, 2, 3)
            ],
            "change_type": ["upsert", "upsert", "upsert", "delete", "DELETE"],
            "customer_id": [f"id{i}" for i in range(70, 110)] + ["id7"] * 20,
            **_ACCOUNT_COLUMN_VALUES,
        },
    ),
}

_ORDER_LINES = [
    "n1,c1,2025-01-02,Pets,10.50,2.0,0.1",
    "n1,c1,2025-01-02,Pets,10.5,2,0.10",
    'n2,,2024-02-29,"Vinyl 12""",+3,-1,',
    'n3,"c,4",2023-01-31, spaced ,,,',
    'n4,"",2021-01-02,back\\slash,"7",9223372036854775807,0',
    "n5,c1,2025-01-02,Pets,1,9223372036854775808,0",
    "n6,c1,2025-02-30,Pets,1,1,0",
    "n7,c1,2025-1-2,Pets,1,1,0",
    "n8,c1,02/01/2025,Pets,1,1,0",
    "n9,c1,2025-01-02,Pets,1e3,1,0",
    "n10,c1,2025-01-02,Pets,NaN,1,0",
    "n11,c1,2025-01-02,Pets, 1,1,0",
    "n12,c1,2025-01-02,Pets,.5,1,0",
    "n13,c1,2025-01-02,Pets,1,1.5,0",
    ",c1,2025-01-02,Pets,1,1,0",
    "n14,c1,,Pets,1,1,0",
    "n15,c1,2025-01-02,Pets,1,1",
    "n16,c1,2025-01-02,Pets,1,1,0,",
    'n17,c1,2025-01-02,"Tea, Coff',
    "",
    " ",
    "export failed; " * 600,
    '"' + 'a ""quoted"" failure, ' * 900,
]
_SUBSCRIPTION_LINES = [
    "s1,2024-01-31,Solo,Web,19.9,2.5,1.0,,,False",
    's2,2024-03-01,,"Reseller, Sud",,,,-3,2024-02-01,True',
    "s3,2024-01-31,Solo,Web,19.9,2.5,1,,pending,True",
    "s4,2024-01-31,Solo,Web,£19,2.5,1,,,False",
    "s5,2024-01-31,Solo,Web,19,2.5,1,,,false",
    "s6,2024-01-31,Solo,Web,19,2.5,1,,,",
]
_EMPLOYEE_LINES = [
    "e1,30.0,Sales,2,4200.0,3,1,,Yes,2.0,3,3,,2,No",
    'e2,,"Legal, Risk",1,2800,0,0,4.5,,,1,2,3,0,',
    "e3,30,Sales,,4200.0,3,1,,Yes,2.0,3,3,,2,No",
]

TABLES = [
    schemas.CUSTOMERS,
    schemas.ORDERS,
    schemas.CAMPAIGN_DAYS,
    schemas.EXPERIMENT,
    schemas.EVENTS,
    schemas.EMPLOYEES,
    schemas.SUBSCRIPTIONS,
    schemas.SUBSCRIPTION_UPDATES,
    schemas.EXPORT_LINES,
]


def write(data_dir: Path, row_factory: Callable[[TableSpec], list[tuple]]) -> str:
    """Write every input table, each split across up to three Parquet files."""
    for table in TABLES:
        rows = row_factory(table)
        for part in range(3 if len(rows) > 3 else 1):
            append_parquet_file(
                data_dir, table, rows[part::3] if len(rows) > 3 else rows
            )
    return str(data_dir)


def awkward_rows(table: TableSpec, seed: int = 1) -> list[tuple]:
    """Generate low-cardinality edge-case rows, with duplicates where the table allows them."""
    if table is schemas.EXPORT_LINES:
        return _generate_export_lines(seed)
    rng = random.Random(f"{table.name}{seed}")
    row_count, choices = _TABLE_GENERATION_SPECS[table.name]
    ids = {
        schemas.CUSTOMERS.name: CUSTOMER_IDS,
        schemas.SUBSCRIPTION_UPDATES.name: range(row_count),
    }
    rows = [
        tuple(
            rng.choice(choices[name]) if name in choices else row_id
            for name in table.columns
        )
        for row_id in ids.get(table.name, [f"id{i}" for i in range(row_count)])
    ]
    if table in (schemas.EMPLOYEES, schemas.SUBSCRIPTIONS):
        rows += [
            (prefix + row[0], *row[1:]) for row in rows[:5] for prefix in ("Z", "z")
        ]
    if table not in (schemas.CUSTOMERS, schemas.EXPERIMENT):
        rows += rows[-8:] + rows[:1] * (row_count // 2)
    rng.shuffle(rows)
    return rows


def one_bare_row(table: TableSpec) -> list[tuple]:
    """Return a single row with every nullable column set to null."""
    row = awkward_rows(table)[0]
    return [
        tuple(
            None if field.nullable else value for field, value in zip(table.schema, row)
        )
    ]


def _generate_export_lines(seed: int) -> list[tuple]:
    def add_header(table: TableSpec, lines: list[str]) -> list[tuple[int, str]]:
        return list(enumerate([",".join(table.columns), *lines], start=1))

    existing_orders = [
        row for row in awkward_rows(schemas.ORDERS, seed) if row[3] != 'Vinyl 12"'
    ][:30]
    replayed_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in existing_orders
    ]
    files = [
        ("orders", "week_1.csv", 6, add_header(schemas.ORDERS, _ORDER_LINES)),
        ("orders", "week_2.csv", 13, add_header(schemas.ORDERS, replayed_lines)),
        ("orders", "only_header.csv", 20, add_header(schemas.ORDERS, [])),
        ("orders", "no_header.csv", 27, list(enumerate(_ORDER_LINES[::2], start=2))),
        (
            "orders",
            "week_4.csv",
            27,
            add_header(schemas.ORDERS, ["n20,,2023-02-01,,,,"]),
        ),
        (
            "subscriptions",
            "accounts.csv",
            6,
            add_header(schemas.SUBSCRIPTIONS, _SUBSCRIPTION_LINES),
        ),
        (
            "employees",
            "staff.csv",
            6,
            add_header(schemas.EMPLOYEES, _EMPLOYEE_LINES + [" "]),
        ),
        (
            "other",
            "a.csv",
            6,
            list(enumerate(["n,gap,none,yes", "-1,1,,True", "+2,,,False"], 1)),
        ),
        ("other", "b.csv", 6, list(enumerate(['yes,n,"x,y"', 'True,3,"1,5"', "4"], 1))),
    ]
    lines = [
        (feed, name, date(2025, 1, day), line_no, line)
        for feed, name, day, content in files
        for line_no, line in content
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
