"""DuckDB reference queries for testing the data quality checks and cleaning jobs."""

from __future__ import annotations

from adtally.functions.sql import (
    CAMPAIGN_EVENTS,
    NORMALIZED_EVENT_TYPE,
    select_counters,
    label,
    select_trimmed,
)
from adtally.ingest.sql import LOAD_AD_EVENTS, LOAD_ADS, LOAD_CAMPAIGNS, LOAD_USERS


def _duplicate_keys_sql(key: str, source_sql: str) -> str:
    return f"FROM (SELECT {key}, count(*) AS cnt FROM ({source_sql}) GROUP BY ALL) WHERE cnt > 1"


def _standardize_gender_sql(canonical: str, users: str) -> str:
    is_variant = (
        f"lower(user_gender) IN ('{canonical[0].lower()}', '{canonical.lower()}')"
    )
    gender = f"if({is_variant}, '{canonical}', user_gender)"
    return f"SELECT * REPLACE ({gender} AS user_gender) FROM ({users})"


TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("users", "campaigns", "ads", "ad_events")
)
DUPLICATE_USERS = _duplicate_keys_sql("user_id", LOAD_USERS)
DUPLICATE_CAMPAIGNS = _duplicate_keys_sql("campaign_id", LOAD_CAMPAIGNS)
DUPLICATE_ADS = _duplicate_keys_sql("ad_id", LOAD_ADS)
DUPLICATE_EVENTS = _duplicate_keys_sql("event_id", LOAD_AD_EVENTS)
USERS_MISSING_PROFILE = "FROM users WHERE user_gender IS NULL OR user_age IS NULL"
ADS_MISSING_CAMPAIGN = "FROM ads WHERE campaign_id IS NULL"
EVENTS_MISSING_FIELDS = """
    FROM ad_events WHERE ad_id IS NULL OR timestamp IS NULL OR event_type IS NULL"""
CAMPAIGNS_INVERTED_DATES = "FROM campaigns WHERE end_date < start_date"
EVENTS_OUTSIDE_CAMPAIGN = """
    FROM ad_events AS event
    WHERE EXISTS (
        FROM ads JOIN campaigns USING (campaign_id)
        WHERE ad_id = event.ad_id AND start_date IS NOT NULL AND end_date IS NOT NULL
          AND event.timestamp::DATE NOT BETWEEN start_date AND end_date
    )"""
ORPHAN_ADS = "FROM ads ANTI JOIN campaigns USING (campaign_id)"
ORPHAN_EVENTS_BY_AD = "FROM ad_events ANTI JOIN ads USING (ad_id)"
ORPHAN_EVENTS_BY_USER = (
    "FROM ad_events ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL"
)

_VALID_AGE = "if(user_age BETWEEN 0 AND 110, user_age, NULL) AS user_age"
_VALID_BUDGET = "if(total_budget > 0, total_budget, 0) AS total_budget"

TRIM_USERS = f"""
    SELECT * REPLACE ({select_trimmed("user_gender", "age_group", "country", "location", "interests")})
    FROM users"""
TRIM_CAMPAIGNS = f"SELECT * REPLACE ({select_trimmed('name')}) FROM campaigns"
STANDARDIZE_MALE = _standardize_gender_sql("Male", TRIM_USERS)
STANDARDIZE_FEMALE = _standardize_gender_sql("Female", TRIM_USERS)
NULL_INVALID_AGE = f"SELECT * REPLACE ({_VALID_AGE}) FROM users"
REPAIR_BUDGET = f"SELECT * REPLACE ({_VALID_BUDGET}) FROM campaigns"
CLEAN_USERS = f"SELECT * REPLACE ({_VALID_AGE}) FROM ({_standardize_gender_sql('Female', STANDARDIZE_MALE)})"
CLEAN_CAMPAIGNS = f"SELECT * REPLACE ({_VALID_BUDGET}) FROM ({TRIM_CAMPAIGNS})"
CLEAN_ADS = TRIM_ADS = f"""
    SELECT ad_id, campaign_id, {select_trimmed("ad_platform", "ad_type")},
           {select_trimmed("target_gender", "target_age_group", "target_interests")}
    FROM ads"""
CLEAN_AD_EVENTS = (
    TRIM_EVENTS
) = f"""
    SELECT * REPLACE ({select_trimmed("day_of_week", "time_of_day", "event_type")}) FROM ad_events"""


def _exceeds_max_length_sql(**max_lengths: int) -> str:
    return " OR ".join(
        f"length(trim({name}, ' ')) > {limit}" for name, limit in max_lengths.items()
    )


def constraint_check_ctes(prefix: str = "", stored_prefix: str | None = None) -> str:
    """Build ``checked_<table>`` CTEs that add a rejection ``reason`` to ``<prefix><table>``.

    If ``stored_prefix`` is set, foreign keys may also reference rows in ``<stored_prefix><table>``.
    """

    def is_orphan(entity: str) -> str:
        parent_keys = f"SELECT {entity}_id FROM checked_{entity}s WHERE reason IS NULL"
        if stored_prefix:
            parent_keys += f" UNION SELECT {entity}_id FROM {stored_prefix}{entity}s"
        return f"{entity}_id NOT IN ({parent_keys})"

    return f"""
    checked_users AS (
        SELECT *, CASE
            WHEN {label("user_gender")} NOT IN ('male', 'female', 'other', 'm', 'f') THEN 'bad_enum'
            WHEN length(user_id) > 50
              OR {_exceeds_max_length_sql(age_group=20, country=50, location=100, interests=255)} THEN 'too_long'
        END AS reason
        FROM {prefix}users
    ), checked_campaigns AS (
        SELECT *, CASE
            WHEN name IS NULL THEN 'null_required' WHEN {_exceeds_max_length_sql(name=150)} THEN 'too_long'
        END AS reason
        FROM {prefix}campaigns
    ), checked_ads AS (
        SELECT *, CASE
            WHEN campaign_id IS NULL THEN 'null_required'
            WHEN {_exceeds_max_length_sql(ad_platform=50, ad_type=50, target_gender=50)}
              OR {_exceeds_max_length_sql(target_age_group=50, target_interests=255)} THEN 'too_long'
            WHEN {is_orphan("campaign")} THEN 'no_parent'
        END AS reason
        FROM {prefix}ads
    ), checked_ad_events AS (
        SELECT *, CASE
            WHEN ad_id IS NULL THEN 'null_required'
            WHEN length(user_id) > 50
              OR {_exceeds_max_length_sql(day_of_week=20, time_of_day=20, event_type=30)} THEN 'too_long'
            WHEN {is_orphan("ad")} THEN 'no_parent'
            WHEN user_id IS NOT NULL AND {is_orphan("user")} THEN 'no_parent'
        END AS reason
        FROM {prefix}ad_events
    )"""


ENFORCE_CONSTRAINTS = f"""
    WITH {constraint_check_ctes()}
    FROM (
        SELECT 'users' AS table_name, user_id AS row_id, reason FROM checked_users
        UNION ALL SELECT 'campaigns', campaign_id::VARCHAR, reason FROM checked_campaigns
        UNION ALL SELECT 'ads', ad_id::VARCHAR, reason FROM checked_ads
        UNION ALL SELECT 'ad_events', event_id::VARCHAR, reason FROM checked_ad_events
    )
    WHERE reason IS NOT NULL"""

DERIVED_FIELD_MISMATCHES = f"""
    SELECT 'ad_events' AS table_name, event_id::VARCHAR AS row_id, 'day_of_week' AS column_name
    FROM ad_events WHERE {label("day_of_week")} <> lower(dayname(timestamp))
    UNION ALL
    SELECT 'ad_events', event_id::VARCHAR, 'time_of_day' FROM ad_events
    WHERE {label("time_of_day")}
        <> ['night', 'morning', 'afternoon', 'evening'][hour(timestamp) // 6 + 1]
    UNION ALL
    SELECT 'campaigns', campaign_id::VARCHAR, 'duration_days' FROM campaigns
    WHERE duration_days <> end_date - start_date
    UNION ALL
    SELECT 'users', user_id, 'age_group'
    FROM (SELECT *, regexp_extract_all(age_group, '[0-9]{{1,3}}')::INTEGER[] AS bounds FROM users)
    WHERE user_age IS NOT NULL AND (
        NOT regexp_full_match(trim(age_group, ' '), '[0-9]{{1,3}}(-[0-9]{{1,3}}|[+])')
        OR user_age < bounds[1] OR user_age > bounds[2]
    )"""

DOUBLE_FIRED_EVENTS = f"""
    SELECT event_id, min(event_id) OVER alike AS original_event_id, count(*) OVER alike AS copies
    FROM ad_events
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
      AND timestamp IS NOT NULL AND event_type IS NOT NULL
    WINDOW alike AS (PARTITION BY ad_id, user_id, timestamp, {NORMALIZED_EVENT_TYPE})
    QUALIFY event_id <> original_event_id"""

SUMMARY_RECONCILIATION = f"""
    WITH placed AS (
        SELECT *, CASE
            WHEN event_id NOT IN (SELECT event_id FROM ad_events JOIN ads USING (ad_id))
            THEN 'no_ad'
            WHEN event_id NOT IN (SELECT event_id FROM {CAMPAIGN_EVENTS}) THEN 'no_campaign'
            WHEN timestamp IS NULL THEN 'undated'
            ELSE 'in_summary'
        END AS outcome
        FROM ad_events
    )
    SELECT outcome, count(event_id) AS events, {select_counters()}
    FROM (SELECT unnest(['no_ad', 'no_campaign', 'undated', 'in_summary']) AS outcome)
    LEFT JOIN placed USING (outcome)
    GROUP BY outcome"""
