"""Explicit schemas for all input tables. Types are never inferred, so ID ``007`` stays a string."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(14, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_AD_COLUMNS = {
    "ad_id": ID,
    "campaign_id": ID,
    "ad_platform": TEXT,
    "ad_type": TEXT,
    "target_gender": TEXT,
    "target_age_group": TEXT,
    "target_interests": TEXT,
}
_EVENT_COLUMNS = {
    "event_id": ID,
    "ad_id": ID,
    "user_id": TEXT,
    "timestamp": TIME,
    "day_of_week": TEXT,
    "time_of_day": TEXT,
    "event_type": TEXT,
}

USERS = build_schema(
    user_id=TEXT,
    user_gender=TEXT,
    user_age=INT,
    age_group=TEXT,
    country=TEXT,
    location=TEXT,
    interests=TEXT,
)
CAMPAIGNS = build_schema(
    campaign_id=ID,
    name=TEXT,
    start_date=DATE,
    end_date=DATE,
    duration_days=INT,
    total_budget=MONEY,
)
ADS = build_schema(**_AD_COLUMNS)
AD_EVENTS = build_schema(**_EVENT_COLUMNS)
EVENT_FEED = build_schema(**_EVENT_COLUMNS, received_at=TIME)
CSV_LINES = build_schema(file_name=TEXT, line_no=ID, line_text=TEXT)
AD_UPDATES = build_schema(update_id=ID, **_AD_COLUMNS, changed_by=TEXT, changed_at=TIME)
DELETE_REQUESTS = build_schema(
    request_id=ID, campaign_id=ID, ad_id=ID, user_id=TEXT, requested_at=TIME
)
ID_CHANGES = build_schema(
    change_id=ID,
    old_campaign_id=ID,
    new_campaign_id=ID,
    old_ad_id=ID,
    new_ad_id=ID,
    old_user_id=TEXT,
    new_user_id=TEXT,
    changed_at=TIME,
)
CAMPAIGN_SPEND = build_schema(
    report_id=ID, campaign_id=ID, spend_date=DATE, amount=MONEY, reported_at=TIME
)
CONVERSION_VALUES = build_schema(
    entry_id=ID, event_id=ID, amount=MONEY, recorded_at=TIME
)

CORE_SCHEMAS = {
    "users": USERS,
    "campaigns": CAMPAIGNS,
    "ads": ADS,
    "ad_events": AD_EVENTS,
}
PRIMARY_KEYS = {table: schema.names[0] for table, schema in CORE_SCHEMAS.items()}

# Partition expression for the warehouse's events table: one partition per date.
EVENT_DATE_PARTITION = "CAST(timestamp AS DATE)"

# Non-key ad columns, all of which are overwritten by an update.
AD_ATTRIBUTES = ADS.names[1:]


class CoreTables(NamedTuple):
    """The four core tables. Ads reference campaigns; events reference ads and optionally users."""

    users: DataFrame
    campaigns: DataFrame
    ads: DataFrame
    ad_events: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, with parent tables before child tables."""
        return self._asdict()
