"""DuckDB reference queries that provide the ground truth for the model tests."""

from __future__ import annotations

from adtally.audience.sql import LABELLED_IMPRESSIONS
from adtally.functions.sql import (
    CAMPAIGN_EVENTS,
    CONVERSION_ENTRIES,
    CTR_COUNTERS,
    NORMALIZED_EVENT_TYPE,
    TOTAL_AMOUNT,
    select_counters,
)

_IN_APRIL = "timestamp >= '2026-04-01' AND timestamp < '2026-05-01'"

CLICK_LABELS = f"""
    SELECT event_id, clicked
    FROM ({LABELLED_IMPRESSIONS}) SEMI JOIN ads USING (ad_id) SEMI JOIN users USING (user_id)
    WHERE {_IN_APRIL}"""

CHURN_LABELS = f"""
    SELECT user_id, count(*) FILTER ({_IN_APRIL}) = 0 AS churned
    FROM ad_events SEMI JOIN users USING (user_id)
    GROUP BY user_id
    HAVING bool_or(timestamp::DATE BETWEEN '2026-03-02' AND '2026-03-31')"""

AD_COUNTS_AROUND_CUTOFF = f"""
    FROM (
        SELECT ad_id, {CTR_COUNTERS}
        FROM ads LEFT JOIN (FROM ad_events WHERE timestamp < '2026-04-01') USING (ad_id)
        GROUP BY ad_id
    ) JOIN (
        SELECT ad_id, {select_counters("impressions", "clicks", prefix="later_")}
        FROM ads LEFT JOIN (FROM ad_events WHERE {_IN_APRIL}) USING (ad_id)
        GROUP BY ad_id
    ) USING (ad_id)"""

FORECAST_WEEK_IMPRESSIONS = f"""
    WITH shown AS (
        SELECT campaign_id, timestamp::DATE AS shown_on FROM {CAMPAIGN_EVENTS}
        WHERE {NORMALIZED_EVENT_TYPE} = 'impression'
    )
    SELECT campaign_id, day, count(*) FILTER (shown_on = day) AS actual_impressions,
           count(*) FILTER (shown_on = day - 7) AS week_before
    FROM (
        SELECT campaign_id, DATE '2026-04-24' + unnest(range(7))::INTEGER AS day
        FROM (SELECT DISTINCT campaign_id FROM shown WHERE shown_on < '2026-04-24')
    ) JOIN shown USING (campaign_id)
    GROUP BY ALL"""

ENGAGEMENTS_AROUND_CUTOFF = f"""
    SELECT DISTINCT user_id, campaign_id, timestamp >= '2026-04-01' AS is_later
    FROM {CAMPAIGN_EVENTS} JOIN users USING (user_id)
    WHERE {NORMALIZED_EVENT_TYPE} IN ('click', 'like', 'share', 'conversion') AND timestamp < '2026-05-01'"""

RUNNING_CAMPAIGNS = """
    SELECT campaign_id FROM campaigns
    WHERE start_date <= '2026-04-30' AND end_date >= '2026-04-01'"""

USER_VALUES = f"""
    SELECT user_id, {TOTAL_AMOUNT} AS actual_value
    FROM users LEFT JOIN (FROM {CONVERSION_ENTRIES} WHERE {_IN_APRIL}) USING (user_id)
    GROUP BY user_id"""
