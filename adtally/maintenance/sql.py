"""DuckDB reference queries that define the expected maintenance job output for the tests."""

from __future__ import annotations

from adtally.functions.sql import CTR, select_counters, label

_ATTRIBUTES = "campaign_id, ad_platform, ad_type, target_gender, target_age_group, target_interests"

# Each known ad's base row (null update_id and changed_at), plus its deduplicated updates.
_AD_VERSIONS = """(
    FROM ads UNION ALL BY NAME SELECT DISTINCT * FROM ad_updates SEMI JOIN ads USING (ad_id)
)"""
_EDIT_WINDOW = "(PARTITION BY ad_id ORDER BY changed_at NULLS FIRST, update_id)"

APPLY_AD_UPDATES = f"""
    SELECT ad_id, {_ATTRIBUTES}, count(update_id) OVER (PARTITION BY ad_id) AS edits,
           changed_at AS last_changed_at
    FROM {_AD_VERSIONS}
    QUALIFY lead(update_id) OVER {_EDIT_WINDOW} IS NULL"""

AUDIT_AD_UPDATES = f"""
    SELECT row_number() OVER (ORDER BY changed_at, update_id) AS audit_id, update_id,
           'ads' AS entity_name, ad_id::VARCHAR AS entity_id, 'UPDATE' AS action,
           changed_by, changed_at,
           'Old platform=' || earlier || ', New platform=' || ad_platform AS details
    FROM (SELECT *, lag(ad_platform) OVER {_EDIT_WINDOW} AS earlier FROM {_AD_VERSIONS})
    WHERE update_id IS NOT NULL"""

AD_HISTORY = f"""
    WITH settled AS (
        SELECT *, to_json(struct_pack({_ATTRIBUTES})) AS content
        FROM {_AD_VERSIONS}
        QUALIFY row_number() OVER (PARTITION BY ad_id, changed_at ORDER BY update_id DESC) = 1
    )
    SELECT ad_id, row_number() OVER {_EDIT_WINDOW}::INTEGER AS version, {_ATTRIBUTES},
           changed_at AS valid_from, lead(changed_at) OVER {_EDIT_WINDOW} AS valid_to
    FROM (FROM settled QUALIFY content IS DISTINCT FROM lag(content) OVER {_EDIT_WINDOW})"""

PLATFORM_ENGAGEMENT_AS_OF = f"""
    WITH periods AS (
        SELECT ad_id, ad_platform, coalesce(changed_at, '-infinity') AS since
        FROM {_AD_VERSIONS}
        QUALIFY row_number() OVER (PARTITION BY ad_id, changed_at ORDER BY update_id DESC) = 1
    )
    SELECT {label("ad_platform")} AS ad_platform, {select_counters()}, {CTR}
    FROM (FROM ad_events WHERE timestamp IS NOT NULL) AS event
    ASOF JOIN periods ON event.ad_id = periods.ad_id AND event.timestamp >= periods.since
    GROUP BY 1"""

CASCADE_DELETE = """
    WITH gone_campaigns AS (FROM campaigns SEMI JOIN delete_requests USING (campaign_id)),
    gone_ads AS (
        FROM ads SEMI JOIN delete_requests USING (ad_id)
        UNION FROM ads SEMI JOIN gone_campaigns USING (campaign_id)
    )
    SELECT 'campaigns' AS table_name, campaign_id AS row_id, NULL::BIGINT AS parent_id
    FROM campaigns ANTI JOIN gone_campaigns USING (campaign_id)
    UNION ALL SELECT 'ads', ad_id, campaign_id FROM ads ANTI JOIN gone_ads USING (ad_id)
    UNION ALL SELECT 'ad_events', event_id, ad_id FROM ad_events ANTI JOIN gone_ads USING (ad_id)"""

DELETE_USERS = """
    WITH gone AS (SELECT user_id FROM users JOIN delete_requests USING (user_id))
    SELECT * REPLACE (if(user_id IN (FROM gone), NULL, user_id) AS user_id) FROM ad_events"""


def _valid_id_mappings_sql(key: str, table: str) -> str:
    return f"""
    SELECT old_{key} AS {key}, new_{key}
    FROM (SELECT DISTINCT old_{key}, new_{key} FROM id_changes WHERE old_{key} <> new_{key})
    QUALIFY count(*) OVER (PARTITION BY old_{key}) = 1
        AND count(*) OVER (PARTITION BY new_{key}) = 1
        AND old_{key} IN (SELECT {table}.{key} FROM {table})
        AND new_{key} NOT IN (SELECT {table}.{key} FROM {table})"""


CASCADE_REKEY = f"""
    WITH user_pairs AS ({_valid_id_mappings_sql("user_id", "users")}),
    campaign_pairs AS ({_valid_id_mappings_sql("campaign_id", "campaigns")}),
    ad_pairs AS ({_valid_id_mappings_sql("ad_id", "ads")})
    FROM (
        SELECT event_id, coalesce(new_ad_id, ad_id) AS ad_id,
               coalesce(new_user_id, user_id) AS user_id
        FROM ad_events LEFT JOIN ad_pairs USING (ad_id) LEFT JOIN user_pairs USING (user_id)
    ) LEFT JOIN (
        SELECT coalesce(new_ad_id, ad_id) AS ad_id,
               coalesce(new_campaign_id, campaign_id) AS campaign_id
        FROM ads LEFT JOIN ad_pairs USING (ad_id) LEFT JOIN campaign_pairs USING (campaign_id)
    ) USING (ad_id)"""

RESOLVE_USER_ID_CHAINS = """
    WITH RECURSIVE changes AS (
        SELECT old_user_id, new_user_id, row_number() OVER (ORDER BY changed_at, change_id) AS turn
        FROM (SELECT DISTINCT * FROM id_changes WHERE old_user_id <> new_user_id)
    ), walk(user_id, held_id, last_turn, hops) AS (
        SELECT user_id, user_id, 0::BIGINT, 0::BIGINT FROM users
        UNION ALL
        SELECT user_id, arg_min(new_user_id, turn), min(turn), hops + 1
        FROM walk JOIN changes ON old_user_id = held_id AND turn > last_turn
        GROUP BY user_id, hops
    ), ends AS (
        SELECT user_id, arg_max(held_id, hops) AS final_user_id, max(hops) AS hops
        FROM walk GROUP BY user_id
    )
    SELECT *, count(*) OVER (PARTITION BY final_user_id) AS merged_users,
           (SELECT count(*) FROM ad_events WHERE ad_events.user_id = ends.user_id) AS events
    FROM ends
    QUALIFY hops > 0"""
