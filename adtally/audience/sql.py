"""DuckDB reference queries used to test the exact and approximate audience jobs."""

from __future__ import annotations

from adtally.functions.sql import (
    CAMPAIGN_EVENTS,
    CTR,
    CTR_COUNTERS,
    VALID_USER_EVENTS,
    CAMPAIGNS_LEFT_JOIN_EVENTS,
    NORMALIZED_EVENT_TYPE,
    items,
    label,
    select_labels,
    percent,
)

CAMPAIGN_REACH_FREQUENCY = f"""
    SELECT campaign_id, count(frequency) AS reach, count(*) FILTER (frequency >= 3) AS reach_3_plus,
           avg(frequency) AS mean_frequency, median(frequency) AS median_frequency,
           max(frequency) AS max_frequency
    FROM campaigns LEFT JOIN (
        SELECT campaign_id, user_id, count(*) AS frequency FROM {CAMPAIGN_EVENTS}
        WHERE user_id IS NOT NULL AND {NORMALIZED_EVENT_TYPE} = 'impression'
        GROUP BY ALL
    ) USING (campaign_id)
    GROUP BY campaign_id"""

CAMPAIGN_FUNNEL = f"""
    WITH steps AS (
        SELECT campaign_id, user_id, timestamp, {NORMALIZED_EVENT_TYPE} AS kind
        FROM {VALID_USER_EVENTS} JOIN ads USING (ad_id)
    ), saw AS (
        SELECT campaign_id, user_id, min(timestamp) AS seen_at
        FROM steps WHERE kind = 'impression' GROUP BY ALL
    ), clicked AS (
        SELECT campaign_id, user_id, min(timestamp) AS clicked_at
        FROM steps NATURAL JOIN saw WHERE kind = 'click' AND timestamp >= seen_at GROUP BY ALL
    ), converted AS (
        SELECT campaign_id, user_id, min(timestamp) AS converted_at
        FROM steps NATURAL JOIN clicked WHERE kind = 'conversion' AND timestamp >= clicked_at
        GROUP BY ALL
    )
    SELECT campaign_id, count(seen_at) AS viewers, count(clicked_at) AS clickers,
           count(converted_at) AS converters
    FROM campaigns NATURAL LEFT JOIN saw NATURAL LEFT JOIN clicked NATURAL LEFT JOIN converted
    GROUP BY campaign_id"""

TARGETING_ACCURACY = f"""
    WITH shown AS (
        SELECT ad_id, event_id,
               coalesce({label("target_gender")}, '') IN ('', 'all', CASE {label("user_gender")}
                   WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE {label("user_gender")} END
               ) AS gender,
               coalesce({label("target_age_group")}, '') IN ('', 'all', {label("age_group")})
                   AS age,
               len(wanted) = 0 OR list_has_any(wanted, held) AS interest
        FROM ad_events
        JOIN (SELECT *, {items("target_interests")} AS wanted FROM ads) USING (ad_id)
        JOIN (SELECT *, {items("interests")} AS held FROM users) USING (user_id)
        WHERE {NORMALIZED_EVENT_TYPE} = 'impression'
    )
    SELECT ad_id, count(event_id) AS impressions, count(*) FILTER (gender) AS gender_matches,
           count(*) FILTER (age) AS age_matches, count(*) FILTER (interest) AS interest_matches,
           count(*) FILTER (gender AND age AND interest) AS full_matches
    FROM ads LEFT JOIN shown USING (ad_id)
    GROUP BY ad_id"""

USER_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS gap
        FROM {VALID_USER_EVENTS}
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
        FROM gaps
    )
    SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
           count(*) AS events, count(DISTINCT ad_id) AS ads_seen, {CTR_COUNTERS}
    FROM numbered
    GROUP BY user_id, visit"""

COHORT_RETENTION = f"""
    WITH weeks AS (
        SELECT user_id, date_trunc('week', timestamp)::DATE AS week,
               min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM {VALID_USER_EVENTS} JOIN users USING (user_id)
    ), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY 1)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
           count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
    FROM weeks JOIN cohorts USING (cohort_week)
    GROUP BY 1, 2, 3"""

ROLLING_ACTIVE_USERS = f"""
    WITH visits AS (
        SELECT DISTINCT user_id, timestamp::DATE AS day,
               min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_day
        FROM {VALID_USER_EVENTS}
    )
    SELECT event_date, count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
           count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
           count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
           count(DISTINCT user_id) AS active_30d
    FROM (SELECT DISTINCT day AS event_date FROM visits)
    JOIN visits ON day BETWEEN event_date - 29 AND event_date
    GROUP BY event_date"""

CLICK_BURST_USERS = f"""
    SELECT user_id, count(*) AS clicks, count(*) FILTER (burst >= 5) AS burst_clicks,
           max(burst) AS max_burst, min(timestamp) FILTER (burst >= 5) AS first_burst_at
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY user_id ORDER BY timestamp RANGE INTERVAL 60 SECOND PRECEDING
        ) AS burst
        FROM {VALID_USER_EVENTS} WHERE {NORMALIZED_EVENT_TYPE} = 'click'
    )
    GROUP BY user_id
    HAVING max_burst >= 5"""

SEGMENT_CUBE = f"""
    SELECT grouping(ad_platform, ad_type, country, age_group)::INTEGER AS rolled_up,
           ad_platform, ad_type, country, age_group,
           count(*) AS events, count(DISTINCT user_id) AS active_users, {CTR_COUNTERS}, {CTR}
    FROM (
        SELECT user_id, event_type, {select_labels("ad_platform", "ad_type", "country", "age_group")}
        FROM ad_events LEFT JOIN ads USING (ad_id) LEFT JOIN users USING (user_id)
    )
    GROUP BY CUBE (ad_platform, ad_type, country, age_group)
    HAVING events > 0"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""
    WITH audiences AS (
        SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
        FROM (SELECT DISTINCT campaign_id, user_id FROM {CAMPAIGN_EVENTS} WHERE user_id IS NOT NULL)
    )
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
           a.size AS users_a, b.size AS users_b, count(*) AS shared_users,
           shared_users / (users_a + users_b - shared_users) AS jaccard
    FROM audiences AS a JOIN audiences AS b USING (user_id)
    WHERE a.campaign_id < b.campaign_id
    GROUP BY 1, 2, 3, 4"""

STRONG_AUDIENCE_OVERLAP = f"""
    FROM ({CAMPAIGN_AUDIENCE_OVERLAP})
    WHERE shared_users >= 5 AND 6 * shared_users >= users_a + users_b"""

AUDIENCE_CLUSTERS = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([campaign_a, campaign_b]) AS here, unnest([campaign_b, campaign_a]) AS there
        FROM ({STRONG_AUDIENCE_OVERLAP})
    ), reachable(campaign_id, here) AS (
        SELECT campaign_id, campaign_id FROM campaigns
        UNION
        SELECT campaign_id, there FROM reachable JOIN links USING (here)
    )
    SELECT campaign_id, min(here) AS cluster_id, count(*) AS cluster_size
    FROM reachable GROUP BY campaign_id"""

LAST_CLICK_ATTRIBUTION = f"""
    SELECT won.event_id AS conversion_id, click.event_id AS click_id, click.ad_id, campaign_id,
           date_sub('second', click.timestamp, won.timestamp) AS lag_seconds
    FROM (FROM ad_events WHERE {NORMALIZED_EVENT_TYPE} = 'conversion') AS won
    LEFT JOIN (FROM ad_events JOIN ads USING (ad_id) WHERE {NORMALIZED_EVENT_TYPE} = 'click') AS click
        ON click.user_id = won.user_id
        AND click.timestamp BETWEEN won.timestamp - INTERVAL 7 DAY AND won.timestamp
    QUALIFY row_number() OVER (
        PARTITION BY won.event_id ORDER BY click.timestamp DESC, click.event_id DESC
    ) = 1"""

LABELLED_IMPRESSIONS = f"""
    SELECT *, EXISTS (
        FROM ad_events AS click
        WHERE {NORMALIZED_EVENT_TYPE} = 'click' AND click.user_id = shown.user_id AND click.ad_id = shown.ad_id
          AND click.timestamp BETWEEN shown.timestamp AND shown.timestamp + INTERVAL 30 MINUTE
    ) AS clicked
    FROM {VALID_USER_EVENTS} AS shown
    WHERE {NORMALIZED_EVENT_TYPE} = 'impression'"""

AD_FATIGUE = f"""
    WITH exposures AS (
        SELECT ad_id, clicked AS was_clicked,
               row_number() OVER (PARTITION BY user_id, ad_id ORDER BY timestamp, event_id) AS n
        FROM ({LABELLED_IMPRESSIONS})
    )
    SELECT {select_labels("ad_type")}, (2 ** floor(log2(n)))::BIGINT AS from_exposure,
           count(*) AS impressions, count(*) FILTER (was_clicked) AS clicked,
           {percent("clicked", "impressions")} AS clicked_percent
    FROM exposures JOIN ads USING (ad_id)
    GROUP BY 1, 2"""

EXACT_CAMPAIGN_REACH = f"""
    SELECT campaign_id, count(*) FILTER ({NORMALIZED_EVENT_TYPE} = 'impression') AS impressions,
           count(DISTINCT user_id) FILTER ({NORMALIZED_EVENT_TYPE} = 'impression') AS reach
    FROM {CAMPAIGNS_LEFT_JOIN_EVENTS}
    GROUP BY campaign_id"""

EXACT_REACH_ROLLUP = f"""
    SELECT {select_labels("ad_platform")}, period, date_trunc(period, timestamp)::DATE AS period_start,
           count(*) AS impressions, count(DISTINCT user_id) AS reach
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM {VALID_USER_EVENTS})
    JOIN ads USING (ad_id)
    WHERE {NORMALIZED_EVENT_TYPE} = 'impression'
    GROUP BY ALL"""

FEED_DELAYS = """
    SELECT received_at::DATE AS received_date, count(*) AS events,
           count(*) FILTER (timestamp::DATE < received_at::DATE) AS late_events,
           list(date_diff('microsecond', timestamp, received_at) / 1e6) AS delays
    FROM (SELECT DISTINCT * FROM event_feed WHERE timestamp IS NOT NULL)
    GROUP BY 1"""

HEAVY_HITTERS = """
    SELECT entity, entity_id, count(*) AS events, (SELECT count(*) FROM ad_events) AS total_events
    FROM (
        SELECT unnest(['ad', 'user']) AS entity, unnest([ad_id::VARCHAR, user_id]) AS entity_id
        FROM ad_events
    )
    WHERE entity_id IS NOT NULL
    GROUP BY 1, 2
    HAVING 200 * events >= (SELECT count(*) FROM ad_events)"""
