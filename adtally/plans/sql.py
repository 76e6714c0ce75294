"""DuckDB reference queries that give the expected results of the multi-step jobs in tests."""

from __future__ import annotations

from adtally.functions.sql import (
    CTR_COUNTERS,
    EVENTS_WITH_FEED,
    NORMALIZED_EVENT_TYPE,
    RISK_LEVEL,
    RISK_REASON,
)
from adtally.ingest import sql as ingest
from adtally.quality import sql as quality
from adtally.reports import sql as reports

KPI_REPORT = f"FROM ({reports.OVERALL_TOTALS}) POSITIONAL JOIN ({reports.OVERALL_CTR})"

REFRESH_DAILY_CAMPAIGN_PERFORMANCE = reports.daily_summary_sql(
    EVENTS_WITH_FEED, "(FROM campaigns ANTI JOIN delete_requests USING (campaign_id))"
)

# These CTEs shadow the stored tables, so the same queries can run against the incoming batch.
_DELIVERY_CTES = f"""
    users AS MATERIALIZED ({ingest.LOAD_USERS}),
    campaigns AS MATERIALIZED ({ingest.LOAD_CAMPAIGNS}),
    ads AS MATERIALIZED ({ingest.LOAD_ADS}),
    ad_events AS MATERIALIZED ({ingest.LOAD_AD_EVENTS})"""

_CHECKS = {
    **{table: f"FROM {table}" for table in ("users", "campaigns", "ads", "ad_events")},
    **{
        f"duplicate_{entity}s": f"SELECT 1 FROM {entity}s GROUP BY {entity}_id HAVING count(*) > 1"
        for entity in ("user", "campaign", "ad")
    },
    "users_missing_profile": quality.USERS_MISSING_PROFILE,
    "ads_missing_campaign": quality.ADS_MISSING_CAMPAIGN,
    "events_missing_fields": quality.EVENTS_MISSING_FIELDS,
    "campaigns_inverted_dates": quality.CAMPAIGNS_INVERTED_DATES,
    "events_outside_campaign": quality.EVENTS_OUTSIDE_CAMPAIGN,
    "orphan_ads": quality.ORPHAN_ADS,
    "orphan_events_by_ad": quality.ORPHAN_EVENTS_BY_AD,
    "orphan_events_by_user": quality.ORPHAN_EVENTS_BY_USER,
}
_CHECK_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS row_count FROM ({query})"
    for name, query in _CHECKS.items()
)

DATA_QUALITY_REPORT = f"""
    SELECT 'stored' AS source, * FROM ({_CHECK_COUNTS})
    UNION ALL
    SELECT 'import', * FROM (WITH {_DELIVERY_CTES} {_CHECK_COUNTS})"""


def _unique_key_rows_sql(query: str, key: str) -> str:
    return f"""
    FROM (SELECT DISTINCT * FROM ({query})) QUALIFY count({key}) OVER (PARTITION BY {key}) = 1"""


BUILD_WAREHOUSE = f"""
    WITH {_DELIVERY_CTES},
    keyed_users AS ({_unique_key_rows_sql(quality.CLEAN_USERS, "user_id")}),
    keyed_campaigns AS ({_unique_key_rows_sql(quality.CLEAN_CAMPAIGNS, "campaign_id")}),
    keyed_ads AS ({_unique_key_rows_sql(quality.CLEAN_ADS, "ad_id")}),
    keyed_ad_events AS ({_unique_key_rows_sql(quality.CLEAN_AD_EVENTS, "event_id")}),
    {quality.constraint_check_ctes("keyed_")}
    SELECT campaign_id, name AS campaign_name, total_budget, total_ads,
           impressions AS total_impressions, clicks AS total_clicks, summary_days, {RISK_LEVEL}
    FROM (
        SELECT campaign_id, name, total_budget, count(DISTINCT ad_id) AS total_ads, {CTR_COUNTERS},
               count(DISTINCT timestamp::DATE) AS summary_days
        FROM (FROM checked_campaigns WHERE reason IS NULL)
        LEFT JOIN (FROM checked_ads WHERE reason IS NULL) USING (campaign_id)
        LEFT JOIN (FROM checked_ad_events WHERE reason IS NULL) USING (ad_id)
        GROUP BY ALL
    )"""

# Table name -> (primary key, parent foreign key, load query, cleaning query).
_TABLES = {
    "users": ("user_id", None, ingest.LOAD_USERS, quality.CLEAN_USERS),
    "campaigns": ("campaign_id", None, ingest.LOAD_CAMPAIGNS, quality.CLEAN_CAMPAIGNS),
    "ads": ("ad_id", "campaign_id", ingest.LOAD_ADS, quality.CLEAN_ADS),
    "ad_events": ("event_id", "ad_id", ingest.LOAD_AD_EVENTS, quality.CLEAN_AD_EVENTS),
}


def _stored_and_incoming_ctes(table: str) -> str:
    key, _, load_sql, clean_sql = _TABLES[table]
    return f"""
    stored_{table} AS ({clean_sql}),
    sent_{table} AS MATERIALIZED (WITH {table} AS ({load_sql}) {clean_sql}),
    keyed_{table} AS ({_unique_key_rows_sql(f"FROM sent_{table}", key)})"""


def _delivery_outcomes_sql(table: str) -> str:
    key, parent_key, *_ = _TABLES[table]
    parent_id = f"if(outcome IN ('inserted', 'updated'), sent.{parent_key}, stored.{parent_key})"
    return f"""
    SELECT '{table}' AS table_name, id::VARCHAR AS row_id, CASE
        WHEN sent.{key} IS NULL THEN 'conflict'
        WHEN reason IS NOT NULL THEN reason
        WHEN stored.{key} IS NULL THEN 'inserted'
        WHEN table_name = 'ad_events' OR sent IS NOT DISTINCT FROM stored THEN 'unchanged'
        ELSE 'updated'
    END AS outcome, {parent_id if parent_key else "NULL::BIGINT"} AS parent_id
    FROM (SELECT DISTINCT {key} AS id FROM sent_{table} WHERE {key} IS NOT NULL)
    LEFT JOIN keyed_{table} AS sent ON sent.{key} = id
    LEFT JOIN checked_{table} AS checked ON checked.{key} = id
    LEFT JOIN stored_{table} AS stored ON stored.{key} = id"""


LOAD_FURTHER_DELIVERY = f"""
    WITH {",".join(map(_stored_and_incoming_ctes, _TABLES))},
    {quality.constraint_check_ctes("keyed_", "stored_")}
    {" UNION ALL ".join(map(_delivery_outcomes_sql, _TABLES))}"""


def published_metrics_sql(events: str = "ad_events") -> str:
    """Build the query for the per-campaign metrics the published views should show for ``events``."""
    return f"""
    SELECT campaign_id, impressions AS total_impressions, clicks AS total_clicks, summary_days,
           summary_impressions, summary_clicks, {RISK_LEVEL}, {RISK_REASON},
           TIMESTAMP '2026-05-15' AS updated_at
    FROM (
        SELECT campaign_id, {CTR_COUNTERS}, count(DISTINCT timestamp::DATE) AS summary_days,
               count(timestamp) FILTER ({NORMALIZED_EVENT_TYPE} = 'impression') AS summary_impressions,
               count(timestamp) FILTER ({NORMALIZED_EVENT_TYPE} = 'click') AS summary_clicks
        FROM campaigns LEFT JOIN ads USING (campaign_id) LEFT JOIN {events} USING (ad_id)
        GROUP BY ALL
    )"""


REFRESH_PUBLISHED_WAREHOUSE = published_metrics_sql()
