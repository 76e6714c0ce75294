"""DuckDB reference queries for testing each streaming job's output after all input is processed."""

from __future__ import annotations

from adtally.functions.sql import (
    CTR,
    CTR_COUNTERS,
    EVENTS_WITH_FEED,
    NORMALIZED_EVENT_TYPE,
    LATEST_SPEND,
    RISK_LEVEL,
    RISK_REASON,
    TOTAL_AMOUNT,
    select_labels,
    select_trimmed,
)
from adtally.ingest.sql import PARSED_EVENT_LINES
from adtally.maintenance.sql import APPLY_AD_UPDATES
from adtally.reports.sql import daily_summary_sql

_ON_TIME_EVENTS = """(
    SELECT DISTINCT * FROM event_feed
    WHERE received_at BETWEEN timestamp AND timestamp + INTERVAL 2 HOUR
)"""

STREAM_CSV_INGEST = f"""
    SELECT event_id, ad_id, user_id, timestamp,
           {select_trimmed("day_of_week", "time_of_day", "event_type")}
    FROM ({PARSED_EVENT_LINES})
    WHERE well_formed AND event_id IS NOT NULL AND ad_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) = 1"""

STREAM_APPEND_EVENTS = """
    SELECT DISTINCT event_id, ad_id, user_id, timestamp, CASE
        WHEN event_id IN (SELECT event_id FROM ad_events) THEN 'already_stored'
        WHEN ad_id IS NULL OR ad_id NOT IN (SELECT ad_id FROM ads) THEN 'no_ad'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'no_user'
        ELSE 'appended'
    END AS outcome
    FROM event_feed"""

INCREMENTAL_DAILY_REFRESH = daily_summary_sql(EVENTS_WITH_FEED)

STREAM_CAMPAIGN_RISK = f"""
    SELECT campaign_id, {CTR_COUNTERS}, {RISK_LEVEL}, {RISK_REASON}
    FROM campaigns LEFT JOIN ads USING (campaign_id) LEFT JOIN {EVENTS_WITH_FEED} USING (ad_id)
    GROUP BY campaign_id"""

STREAM_USER_ACTIVITY = f"""
    SELECT user_id, last_event_time, CASE
        WHEN last_event_time IS NULL OR last_event_time < '2026-04-15' THEN 'churned'
        WHEN last_stored IS NULL THEN 'new'
        WHEN last_stored < '2026-04-01' THEN 'returned'
        ELSE 'active'
    END AS status
    FROM users
    LEFT JOIN (SELECT user_id, max(timestamp) AS last_stored FROM ad_events GROUP BY 1)
        USING (user_id)
    LEFT JOIN (SELECT user_id, max(timestamp) AS last_event_time FROM {EVENTS_WITH_FEED} GROUP BY 1)
        USING (user_id)"""

STREAM_PLATFORM_WINDOWS = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(minutes_back) AS window_start,
           {select_labels("ad_platform")}, {CTR_COUNTERS}, {CTR}
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {_ON_TIME_EVENTS})
    JOIN ads USING (ad_id)
    GROUP BY 1, 2"""

STREAM_CLICK_MATCHING = f"""
    SELECT click.event_id AS click_id, shown.event_id AS impression_id,
           date_sub('second', shown.timestamp, click.timestamp) AS lag_seconds
    FROM (FROM {_ON_TIME_EVENTS} WHERE {NORMALIZED_EVENT_TYPE} = 'click') AS click
    LEFT JOIN (FROM {_ON_TIME_EVENTS} WHERE {NORMALIZED_EVENT_TYPE} = 'impression') AS shown
        ON shown.user_id = click.user_id AND shown.ad_id = click.ad_id
        AND shown.timestamp BETWEEN click.timestamp - INTERVAL 30 MINUTE AND click.timestamp
    QUALIFY row_number() OVER (
        PARTITION BY click.event_id ORDER BY shown.timestamp DESC, shown.event_id DESC
    ) = 1"""

STREAM_FREQUENCY_ALERTS = f"""
    SELECT user_id, campaign_id, timestamp::DATE AS event_date, count(*) AS impressions,
           list(timestamp ORDER BY timestamp)[6] AS exceeded_at
    FROM {_ON_TIME_EVENTS} JOIN ads USING (ad_id) JOIN campaigns USING (campaign_id)
    WHERE user_id IS NOT NULL AND {NORMALIZED_EVENT_TYPE} = 'impression'
    GROUP BY 1, 2, 3
    HAVING impressions > 5"""

STREAM_AD_UPDATES = daily_summary_sql(EVENTS_WITH_FEED, ads=f"({APPLY_AD_UPDATES})")

STREAM_BUDGET_OVERRUNS = f"""
    SELECT campaign_id, budget AS total_budget, {TOTAL_AMOUNT} AS spend,
           (budget - spend)::DECIMAL(24, 2) AS remaining_budget, spend > budget AS over_budget,
           min(spend_date) FILTER (so_far > budget) AS first_over_date
    FROM (
        SELECT campaign_id, greatest(total_budget, 0) AS budget, spend_date, amount,
               sum(amount) OVER (PARTITION BY campaign_id ORDER BY spend_date) AS so_far
        FROM campaigns LEFT JOIN {LATEST_SPEND} USING (campaign_id)
    )
    GROUP BY campaign_id, budget"""
