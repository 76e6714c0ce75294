"""A small edge-case dataset. All ids, names and malformed lines are synthetic.

Values are sampled from short lists, so ties, duplicates and boundary values are common. The data
includes nulls throughout, ids beyond 32 bits, an empty user id, and timestamps before 1970, in a
DST gap or a microsecond past a threshold. It is also skewed: one ad and one user each account for
over a third of the events.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import parse_timestamp, make_csv_lines

USER_IDS = [
    "007",
    "7",
    "",
    " 7",
    "Ab",
    "ab",
    "x" * 51,
    *[f"u{number}" for number in range(23)],
]
CAMPAIGN_IDS = [2**40, -1, 0, *range(1, 10)]
AD_IDS = [2**62, -5, 0, *range(1, 22)]

PROFILE_VALUES = {
    "user_gender": [
        "Male",
        "Female",
        "m",
        " F ",
        "OTHER",
        "Other",
        "Male\t",
        "o",
        "",
        None,
    ],
    "user_age": [-1, 0, 20, 29, 30, 65, 110, 111, None],
    "age_group": [
        "20-29",
        " 20-29",
        "65+",
        "029-030",
        "30-20",
        "1000+",
        "65+\t",
        "all",
        "",
        None,
    ],
    "country": ["Ålandia", "ÅLANDIA ", "Alandia", 'The "Isles", North', "  ", None],
    "location": [
        "a\\b",
        "\U0001f30d" * 100,
        " " * 101,
        "Port",
        "Port",
        "y" * 101,
        None,
    ],
    "interests": ["chess", "Chess , jazz,,chess", "CAFÉS", "jazz\t", ",", "", None],
}
AD_VALUES = {
    "campaign_id": [*CAMPAIGN_IDS[:-1], *CAMPAIGN_IDS[:-1], 999, None],
    "ad_platform": ["Pine", " PINE", "Oak", "oak ", "Elm", "Elm", "", "z" * 51, None],
    "ad_type": ["Clip", "clip ", "Banner", None],
    "target_gender": ["All", "Male", " female", "m", "", None],
    "target_age_group": ["ALL", "20-29 ", "65+", None],
    "target_interests": ["chess", " Cafés, jazz", " , ", None],
}
EVENT_TYPES = [
    *["Impression"] * 8,
    *["Click"] * 4,
    *[
        " IMPRESSION ",
        "click ",
        "Click\r",
        "Like",
        "Share",
        "Conversion",
        "conversion",
        "",
        None,
    ],
]
STORED_DAYS = [
    "1969-12-31 23:30",
    "2026-02-10 23:59",
    "2026-03-08 01:30",
    "2026-03-15 01:30",
    "2026-03-31 23:30",
    "2026-04-20 05:59",
    "2026-04-30 23:30",
]
FEED_DAYS = [
    "2026-05-01 23:00",
    "2026-05-02 01:00",
    "2026-05-02 09:00",
    "2026-05-04 12:00",
]
OFFSETS = [
    0,
    0,
    0.5,
    30,
    60,
    60.000001,
    1800,
    1800.000001,
    1830,
    3600,
    3600.5,
    5400.500001,
]
ARRIVAL_DELAYS = [0, 1, 1, 60, 1800, 5400, 7200, 7200, 7200.000001, -1, 40 * 86400]
AMOUNTS = [
    *map(Decimal, ["0", "0.05", "0.05", "-700", "1000", "1000", "999999999999.99"]),
    None,
]

# Deliberately corrupted field values.
MALFORMED_FIELDS = [
    " 1",
    "1 ",
    "1.0",
    "1e3",
    "+5",
    "-",
    "٣",
    "9" * 20,
    "31-02-2026",
    "2026-03-05",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_fields(values: dict[str, Sequence]) -> dict:
        return {name: rng.choice(choices) for name, choices in values.items()}

    def sample_skewed_id(ids: Sequence, unknown_id: object) -> object:
        return (
            ids[0] if rng.random() < 0.35 else rng.choice([*ids[:-3], unknown_id, None])
        )

    def sample_timestamp(base_times: Sequence[str]) -> datetime:
        return parse_timestamp(rng.choice(base_times)) + timedelta(
            seconds=rng.choice(OFFSETS)
        )

    def make_campaign(campaign_id: int) -> dict:
        dates = [
            date(2026, 3, 8),
            date(2026, 4, 1),
            date(2026, 4, 30),
            date(2026, 5, 1),
            None,
        ]
        budgets = ["0", "-0.01", "0.05", "1000", "999999999999.99"]
        values = {
            "name": ["Spring", ' "Big", sale ', "Sale", "", "n" * 150, "n" * 151, None],
            "start_date": [date(2026, 2, 10), date(2026, 2, 11), *dates],
            "end_date": dates,
            "duration_days": [0, 24, 29, -24, None],
            "total_budget": [*map(Decimal, budgets), None],
        }
        return {"campaign_id": campaign_id, **sample_fields(values)}

    def make_event(event_id: int) -> dict:
        user_id = sample_skewed_id(USER_IDS, "ghost")
        base_times = STORED_DAYS[: 4 if user_id in USER_IDS[8:14] else None]
        return {
            "event_id": event_id,
            "ad_id": sample_skewed_id(AD_IDS, 999),
            "user_id": user_id,
            "timestamp": sample_timestamp(base_times) if rng.random() < 0.95 else None,
            "day_of_week": rng.choice(["Sunday", " TUESDAY", "Wednesday", "", None]),
            "time_of_day": rng.choice(
                ["Night", "evening ", "Morning", "Night\t", None]
            ),
            "event_type": rng.choice(EVENT_TYPES),
        }

    def make_feed_event(event_id: int) -> dict:
        received_at = sample_timestamp(FEED_DAYS)
        event_time = received_at - timedelta(seconds=rng.choice(ARRIVAL_DELAYS))
        return make_event(event_id) | {
            "user_id": sample_skewed_id([*USER_IDS, None, None], "ghost"),
            "timestamp": event_time if rng.random() < 0.95 else None,
            "received_at": received_at,
        }

    def make_ad_update(update_id: int) -> dict:
        return {
            "update_id": update_id,
            "ad_id": sample_skewed_id(AD_IDS, 999) or 0,
            **sample_fields(
                AD_VALUES
                if rng.random() < 0.3
                else {"ad_platform": ["Oak", "oak ", None]}
            ),
            "changed_by": rng.choice(["ana", None]),
            "changed_at": (
                sample_timestamp(STORED_DAYS)
                if rng.random() < 0.9
                else parse_timestamp("2026-04-01")
            ),
        }

    def make_id_change(change_id: int) -> dict:
        change = {"change_id": change_id, "changed_at": sample_timestamp(FEED_DAYS)}
        for key, ids, new_ids, probability in (
            ("campaign_id", CAMPAIGN_IDS, range(990, 1000), 0.1),
            ("ad_id", AD_IDS, range(980, 1000), 0.2),
            ("user_id", USER_IDS, ["ghost", *"abcdefghijklmn"], 0.9),
        ):
            if rng.random() < probability:
                change[f"old_{key}"] = rng.choice([*ids, *new_ids[:5], None])
                change[f"new_{key}"] = rng.choice([*ids[:8], *new_ids, None])
        return change

    def make_spend_report(report_id: int) -> dict:
        return {
            "report_id": report_id,
            "campaign_id": sample_skewed_id(CAMPAIGN_IDS, 999),
            "spend_date": (
                sample_timestamp(STORED_DAYS).date() if rng.random() < 0.95 else None
            ),
            "amount": rng.choice(AMOUNTS),
            "reported_at": parse_timestamp(rng.choice(FEED_DAYS)),
        }

    def make_conversion_value(entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "event_id": rng.choice([*range(-10, 900), None]),
            "amount": rng.choice(AMOUNTS),
            "recorded_at": sample_timestamp(STORED_DAYS),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), k=len(rows) * 6 // 5
        )

    def make_csv_files(rows: list[dict], conflicting_rows: list[dict]) -> list[dict]:
        """Build four CSV files: clean, malformed (delivered twice), conflicting and empty."""
        clean_rows = [
            row for row in rows[:12] if None not in row.values() and len(str(row)) < 230
        ]
        dirty_rows = (
            [row for row in rows if row not in clean_rows]
            + conflicting_rows
            + rows[-2:]
        )
        dirty_lines = [
            _format_csv_line(row, rng, fault_share=0.12) for row in dirty_rows
        ]
        dirty_lines += ["", "\r", " ", ",,,,,,"]
        return [
            *make_csv_lines(
                "b.csv",
                *[_format_csv_line(row, rng, fault_share=0) for row in clean_rows],
            ),
            *make_csv_lines("a.csv", *dirty_lines) * 2,
            *make_csv_lines(
                "Z.csv",
                *[
                    _format_csv_line(row, rng, fault_share=0)
                    for row in conflicting_rows[:2]
                ],
            ),
            *make_csv_lines("é.csv"),
        ]

    def make_core_tables(
        user_ids, campaign_ids, ad_ids, event_ids
    ) -> dict[str, list[dict]]:
        return {
            "users": [
                {"user_id": user_id, **sample_fields(PROFILE_VALUES)}
                for user_id in user_ids
            ],
            "campaigns": [make_campaign(campaign_id) for campaign_id in campaign_ids],
            "ads": [{"ad_id": ad_id, **sample_fields(AD_VALUES)} for ad_id in ad_ids],
            "ad_events": [make_event(event_id) for event_id in event_ids],
        }

    core_tables = make_core_tables(USER_IDS, CAMPAIGN_IDS, AD_IDS, range(-10, 890))
    core_tables["ads"][5]["campaign_id"], core_tables["ads"][6]["campaign_id"] = (
        None,
        999,
    )
    conflicts = make_core_tables(
        USER_IDS[-3:], CAMPAIGN_IDS[-1:], AD_IDS[-3:], range(860, 890)
    )
    ids_to_delete = {
        "campaign_id": [*CAMPAIGN_IDS[1:3], 999, None],
        "ad_id": [*AD_IDS[1:4], 999, None],
        "user_id": [*USER_IDS[:3], "ghost", None],
    }
    return {
        **core_tables,
        **{
            f"{table}_csv": make_csv_files(rows, conflicts[table])
            for table, rows in core_tables.items()
        },
        "event_feed": add_duplicates(
            [make_feed_event(event_id) for event_id in range(850, 1450)]
        ),
        "ad_updates": add_duplicates(
            [make_ad_update(update_id) for update_id in range(150)]
        ),
        "delete_requests": add_duplicates(
            [
                {
                    "request_id": request_id,
                    "requested_at": sample_timestamp(FEED_DAYS),
                    **sample_fields(ids_to_delete),
                }
                for request_id in range(10)
            ]
        ),
        "id_changes": add_duplicates(
            [make_id_change(change_id) for change_id in range(70)]
        ),
        "campaign_spend": add_duplicates(
            [make_spend_report(report_id) for report_id in range(200)]
        ),
        "conversion_values": add_duplicates(
            [make_conversion_value(entry_id) for entry_id in range(900)]
        ),
    }


def _format_csv_line(row: dict, rng: random.Random, fault_share: float) -> str:
    def format_value(value: object) -> str:
        if isinstance(value, datetime):
            return value.isoformat(" ", "seconds")
        if isinstance(value, date):
            return rng.choice(
                [f"{value:%d-%m-%Y}", f"{value.day}-{value.month}-{value.year}"]
            )
        return rng.choice(["", r"\N"]) if value is None else str(value)

    fields = [format_value(value) for value in row.values()]
    if rng.random() < fault_share:
        index = rng.randrange(len(fields))
        fields[index : index + 1] = rng.choices(
            MALFORMED_FIELDS, k=rng.choice([0, 1, 1, 1, 2])
        )
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix(rng.choice(["\n", "\r\n"]))
