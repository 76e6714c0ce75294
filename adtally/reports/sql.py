"""DuckDB reference queries for testing the reports.

These queries join before aggregating, whereas the Spark plans they verify aggregate first.
"""

from __future__ import annotations

from adtally.functions.sql import (
    CONVERSION_ENTRIES,
    CTR,
    CTR_COUNTERS,
    CAMPAIGNS_LEFT_JOIN_EVENTS,
    USERS_LEFT_JOIN_EVENTS,
    NORMALIZED_EVENT_TYPE,
    LATEST_SPEND,
    RISK_LEVEL,
    RISK_REASON,
    TOTAL_AMOUNT,
    select_counters,
    items,
    select_labels,
    percent,
)
from adtally.quality.sql import CLEAN_AD_EVENTS, CLEAN_ADS, CLEAN_CAMPAIGNS, CLEAN_USERS

DIM_USER = CLEAN_USERS
DIM_CAMPAIGN = f"SELECT * RENAME (name AS campaign_name) FROM ({CLEAN_CAMPAIGNS})"
DIM_AD = CLEAN_ADS

_FACT_COLUMNS = """event_id, ad_id, user_id, timestamp, timestamp::DATE AS event_date,
    * EXCLUDE (event_id, ad_id, user_id, timestamp)"""
FACT_AD_EVENT = f"SELECT {_FACT_COLUMNS} FROM ({CLEAN_AD_EVENTS})"
WRITE_EVENTS_BY_DATE = f"SELECT {_FACT_COLUMNS} FROM ad_events"

CAMPAIGN_PERFORMANCE = f"""
    SELECT campaign.* EXCLUDE (duration_days), count(DISTINCT ad_id) AS total_ads,
           {select_counters(prefix="total_")}
    FROM ({DIM_CAMPAIGN}) AS campaign
    LEFT JOIN ads USING (campaign_id) LEFT JOIN ad_events USING (ad_id)
    GROUP BY ALL"""

CAMPAIGN_IMPRESSIONS = f"""
    SELECT * EXCLUDE (total_clicks, total_likes, total_shares, total_conversions)
    FROM ({CAMPAIGN_PERFORMANCE})"""

AD_PERFORMANCE = f"""
    SELECT ad_id, campaign_id, campaign_name, ad.* EXCLUDE (ad_id, campaign_id), {select_counters()}
    FROM ({DIM_AD}) AS ad
    LEFT JOIN ({DIM_CAMPAIGN}) USING (campaign_id) LEFT JOIN ad_events USING (ad_id)
    GROUP BY ALL"""

USER_ENGAGEMENT = f"""
    SELECT profile.*, count(DISTINCT ad_id) AS ads_seen, {select_counters()}
    FROM ({DIM_USER}) AS profile LEFT JOIN ad_events USING (user_id)
    GROUP BY ALL"""

_VIEWS = {
    "vw_dim_user": DIM_USER,
    "vw_dim_campaign": DIM_CAMPAIGN,
    "vw_dim_ad": DIM_AD,
    "vw_fact_ad_event": FACT_AD_EVENT,
    "vw_campaign_performance": CAMPAIGN_PERFORMANCE,
    "vw_ad_performance": AD_PERFORMANCE,
    "vw_user_engagement": USER_ENGAGEMENT,
}
PUBLISH_BI_VIEWS = " UNION ALL ".join(f"""
    SELECT '{name}' AS view_name, (SELECT count(*) FROM ({view})) AS row_count,
           string_agg(column_name, ',' ORDER BY column_name) AS column_names
    FROM (DESCRIBE {view})""" for name, view in _VIEWS.items())

WIDE_EVENT_FACT = f"""
    SELECT event_id, event_date, event_type, ad_id, ad_platform, ad_type,
           campaign_id, campaign_name,
           (event_date >= start_date)::INTEGER + (event_date <= end_date)::INTEGER = 2
               AS in_campaign,
           user_id, country, age_group
    FROM ({FACT_AD_EVENT})
    LEFT JOIN ({DIM_AD}) USING (ad_id)
    LEFT JOIN ({DIM_CAMPAIGN}) USING (campaign_id)
    LEFT JOIN ({DIM_USER}) USING (user_id)"""

OVERALL_TOTALS = """
    FROM (SELECT count(*) AS total_users FROM users)
    POSITIONAL JOIN (SELECT count(*) AS total_events FROM ad_events)"""

OVERALL_CTR = f"""
    SELECT if(events > 0, shown, NULL) AS impressions,
           if(events > 0, clicked, NULL) AS clicks, {CTR}
    FROM (SELECT count(*), {CTR_COUNTERS} FROM ad_events) AS totals(events, shown, clicked)"""

EVENT_MIX = f"SELECT {NORMALIZED_EVENT_TYPE} AS event_type, count(*) AS event_count FROM ad_events GROUP BY ALL"

PLATFORM_ENGAGEMENT = f"""
    SELECT {select_labels("ad_platform")}, {select_counters("impressions", "clicks", "likes", "shares")}, {CTR}
    FROM ads LEFT JOIN ad_events USING (ad_id)
    GROUP BY 1"""

DAYPART_ENGAGEMENT = f"""
    SELECT *, impressions / nullif(sum(impressions) OVER (PARTITION BY ad_platform), 0)
                  AS impression_share
    FROM (
        SELECT {select_labels("ad_platform", "day_of_week", "time_of_day")}, {CTR_COUNTERS}, {CTR}
        FROM ads JOIN ad_events USING (ad_id)
        GROUP BY 1, 2, 3
    )"""

TOP_CAMPAIGNS_BY_IMPRESSIONS = f"""
    FROM ({CAMPAIGN_PERFORMANCE}) ORDER BY total_impressions DESC, campaign_id LIMIT 5"""

TOP_CAMPAIGNS_BY_CLICKS = f"""
    FROM ({CAMPAIGN_PERFORMANCE}) ORDER BY total_clicks DESC, campaign_id LIMIT 5"""


def _unit_cost_sql(count: str, scale: int) -> str:
    scaled_budget = f"(total_budget::DECIMAL(30, 2) * {2 * 10**scale})::HUGEINT"
    return f"(({scaled_budget} + {count}) // nullif(2 * {count}, 0) || 'e-{scale}')::DOUBLE"


CAMPAIGN_COST_METRICS = f"""
    SELECT campaign_id, campaign_name, total_budget, total_impressions, total_clicks,
           {percent("total_clicks", "total_impressions")} AS ctr_percent,
           {_unit_cost_sql("total_clicks", 4)} AS cost_per_click,
           {_unit_cost_sql("total_impressions", 6)} AS cost_per_impression
    FROM ({CAMPAIGN_PERFORMANCE})"""

_SEGMENT_FIGURES = f"count(DISTINCT user_id) AS users_count, {CTR_COUNTERS}, {CTR}"

COUNTRY_ENGAGEMENT = f"""
    SELECT {select_labels("country")}, {_SEGMENT_FIGURES} FROM {USERS_LEFT_JOIN_EVENTS} GROUP BY 1"""

AGE_GROUP_ENGAGEMENT = f"""
    SELECT {select_labels("age_group")}, {_SEGMENT_FIGURES} FROM {USERS_LEFT_JOIN_EVENTS} GROUP BY 1"""

INTEREST_ENGAGEMENT = f"""
    SELECT interest, {_SEGMENT_FIGURES}
    FROM (SELECT user_id, unnest({items("interests")}) AS interest FROM users)
    LEFT JOIN ad_events USING (user_id)
    GROUP BY 1"""

TOP_ADS_PER_SEGMENT = f"""
    SELECT country, age_group,
           row_number() OVER (PARTITION BY country, age_group ORDER BY clicks DESC, ad_id)::INTEGER
               AS place,
           ad_id, impressions, clicks, {CTR}
    FROM (
        SELECT {select_labels("country", "age_group")}, ad_id, {CTR_COUNTERS}
        FROM ad_events JOIN ads USING (ad_id) JOIN users USING (user_id)
        GROUP BY ALL
    )
    WHERE clicks > 0
    QUALIFY place <= 5"""

_LAST_EVENTS = f"""
    SELECT user_id, user_gender, age_group, country, max(timestamp) AS last_event_time
    FROM ({DIM_USER}) LEFT JOIN ad_events USING (user_id)
    GROUP BY ALL"""

CHURNED_USERS = (
    f"FROM ({_LAST_EVENTS}) WHERE (last_event_time >= '2026-04-01') IS NOT TRUE"
)

CHURN_BY_SEGMENT = f"""
    SELECT {select_labels("country", "age_group")}, count(*) AS users_count,
           count(*) FILTER (last_event_time IS NULL) AS never_active,
           count(*) FILTER (last_event_time < '2026-04-01') AS lapsed,
           {percent("never_active + lapsed", "users_count")} AS churn_percent
    FROM ({_LAST_EVENTS})
    GROUP BY 1, 2"""


def daily_summary_sql(
    events: str = "ad_events", campaigns: str = "campaigns", ads: str = "ads"
) -> str:
    """Build the daily campaign summary query over the given event, campaign and ad tables."""
    return f"""
    SELECT campaign_id, timestamp::DATE AS event_date, {select_counters()}
    FROM {events} JOIN {ads} USING (ad_id) JOIN {campaigns} USING (campaign_id)
    WHERE timestamp IS NOT NULL
    GROUP BY ALL"""


DAILY_CAMPAIGN_PERFORMANCE = daily_summary_sql()

EXPORT_DAILY_CSV = f"""
    SELECT '"' || concat_ws('","', *COLUMNS(*)) || '"' AS line
    FROM ({DAILY_CAMPAIGN_PERFORMANCE})"""

REFRESH_CAMPAIGN_RISK = f"""
    SELECT campaign_id, {RISK_LEVEL}, {RISK_REASON}, TIMESTAMP '2026-05-01' AS updated_at
    FROM (SELECT campaign_id, {CTR_COUNTERS} FROM {CAMPAIGNS_LEFT_JOIN_EVENTS} GROUP BY ALL)"""

BUDGET_PACING = f"""
    WITH calendar AS (
        SELECT *, unnest(generate_series(
            start_date, least(end_date, DATE '2026-04-30'), INTERVAL 1 DAY
        ))::DATE AS event_date
        FROM ({CLEAN_CAMPAIGNS})
        WHERE start_date <= end_date
    )
    SELECT campaign_id, event_date AS day,
           coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
           sum(coalesce(clicks, 0)) OVER (PARTITION BY campaign_id ORDER BY event_date)::BIGINT
               AS clicks_to_date,
           total_budget::DOUBLE * (event_date - start_date + 1) / (end_date - start_date + 1)
               AS planned_to_date,
           planned_to_date / nullif(clicks_to_date, 0) AS cost_per_click_to_date
    FROM calendar LEFT JOIN ({DAILY_CAMPAIGN_PERFORMANCE}) USING (campaign_id, event_date)"""

ROLLING_CAMPAIGN_CTR = f"""
    WITH daily AS ({DAILY_CAMPAIGN_PERFORMANCE}), fortnights AS (
        SELECT today.campaign_id, today.event_date, earlier.impressions, earlier.clicks,
               today.event_date - earlier.event_date < 7 AS this_week
        FROM daily AS today JOIN daily AS earlier USING (campaign_id)
        WHERE today.event_date - earlier.event_date BETWEEN 0 AND 13
    )
    SELECT campaign_id, event_date,
           sum(impressions) FILTER (this_week)::BIGINT AS impressions_7d,
           sum(clicks) FILTER (this_week)::BIGINT AS clicks_7d,
           {percent("clicks_7d", "impressions_7d")} AS ctr_7d,
           {percent("sum(clicks) - clicks_7d", "(sum(impressions) - impressions_7d)")}
               AS ctr_previous_7d
    FROM fortnights
    GROUP BY campaign_id, event_date"""

CAMPAIGN_RISK_HISTORY = f"""
    WITH totals AS (
        SELECT campaign_id, event_date, row_number() OVER so_far AS day_number,
               sum(impressions) OVER so_far AS impressions, sum(clicks) OVER so_far AS clicks
        FROM ({DAILY_CAMPAIGN_PERFORMANCE})
        WINDOW so_far AS (PARTITION BY campaign_id ORDER BY event_date)
    ), days AS (
        SELECT *, day_number - row_number() OVER (
            PARTITION BY campaign_id, risk_level ORDER BY event_date
        ) AS run
        FROM (SELECT *, {RISK_LEVEL} FROM totals)
    )
    SELECT campaign_id, min(event_date) AS valid_from,
           lead(min(event_date)) OVER (PARTITION BY campaign_id ORDER BY min(event_date))
               AS valid_to,
           risk_level, count(*) AS active_days
    FROM days
    GROUP BY campaign_id, risk_level, run"""

CAMPAIGN_CLICK_ANOMALIES = f"""
    WITH daily AS ({DAILY_CAMPAIGN_PERFORMANCE}), calendar AS (
        SELECT DISTINCT campaign_id, event_date + unnest(range(29))::INTEGER AS day FROM daily
    ), compared AS (
        SELECT campaign_id, day,
               coalesce(sum(impressions) FILTER (event_date = day), 0)::BIGINT AS shown,
               coalesce(sum(clicks) FILTER (event_date = day), 0)::BIGINT AS clicked,
               sum(impressions) FILTER (event_date BETWEEN day - 28 AND day - 1) AS shown_before,
               sum(clicks) FILTER (event_date BETWEEN day - 28 AND day - 1) AS clicked_before,
               least(day - min(event_date), 28) AS days_before
        FROM calendar JOIN daily USING (campaign_id)
        GROUP BY 1, 2
        HAVING count(*) FILTER (event_date BETWEEN day - 28 AND day - 1) >= 7
           AND clicked_before >= 5
    ), tests AS (
        SELECT *, 'volume' AS measure, clicked_before / days_before AS expected_clicks FROM compared
        UNION ALL
        SELECT *, 'rate', clicked_before / nullif(shown_before, 0) * shown FROM compared
    )
    SELECT campaign_id, day AS event_date, shown AS impressions, clicked AS clicks, measure,
           expected_clicks, 2 * (sqrt(clicked) - sqrt(expected_clicks)) AS deviation
    FROM tests JOIN campaigns USING (campaign_id)
    WHERE abs(deviation) >= 3 AND (clicked >= 5 OR expected_clicks >= 5) AND day < '2026-05-01'
      AND (deviation > 0 OR end_date IS NULL OR day <= greatest(start_date, end_date))"""

CAMPAIGN_RETURN_ON_SPEND = f"""
    WITH spent AS (
        SELECT campaign_id, trim(name, ' ') AS campaign_name, {TOTAL_AMOUNT} AS spend
        FROM campaigns LEFT JOIN {LATEST_SPEND} USING (campaign_id)
        GROUP BY ALL
    ), earned AS (
        SELECT campaign_id, count(DISTINCT event_id) AS conversions,
               count(DISTINCT event_id) FILTER (amount IS NOT NULL) AS valued_conversions,
               {TOTAL_AMOUNT} AS revenue
        FROM campaigns LEFT JOIN ads USING (campaign_id)
        LEFT JOIN {CONVERSION_ENTRIES} USING (ad_id)
        GROUP BY ALL
    )
    SELECT *, (revenue - spend)::DECIMAL(24, 2) AS net_return,
           if(spend > 0, revenue::DOUBLE / spend::DOUBLE, NULL) AS return_on_spend,
           spend::DOUBLE / nullif(conversions, 0) AS cost_per_conversion
    FROM spent JOIN earned USING (campaign_id)"""

SPEND_DELIVERY_CHECK = f"""
    WITH delivered AS (
        SELECT campaign_id, timestamp::DATE AS day, count(*) AS shown
        FROM ad_events JOIN ads USING (ad_id)
        WHERE {NORMALIZED_EVENT_TYPE} = 'impression' AND timestamp IS NOT NULL AND campaign_id IS NOT NULL
        GROUP BY ALL
    ), days AS (
        FROM (SELECT campaign_id, spend_date AS day, amount AS spend FROM {LATEST_SPEND})
        FULL JOIN delivered USING (campaign_id, day)
    )
    SELECT days.campaign_id, day, spend, coalesce(shown, 0) AS impressions, CASE
        WHEN campaigns.campaign_id IS NULL THEN 'no_campaign'
        WHEN spend IS NULL THEN 'unreported'
        WHEN spend > 0 AND start_date IS NOT NULL AND end_date IS NOT NULL
         AND (day < start_date OR day > end_date) THEN 'outside_campaign'
        WHEN spend > 0 AND impressions = 0 THEN 'no_delivery'
        ELSE 'ok'
    END AS status
    FROM days LEFT JOIN campaigns ON campaigns.campaign_id = days.campaign_id"""
