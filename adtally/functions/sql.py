"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries define each job's expected output and favor clarity over scalability. Jobs
never run them; the tests compare their results with the Spark results.
"""

from __future__ import annotations

ALL_COUNTERS = ("impressions", "clicks", "likes", "shares", "conversions")


def label(column: str) -> str:
    """Build an expression that normalizes a label by trimming spaces and lowercasing it."""
    return f"lower(trim({column}, ' '))"


def select_labels(*columns: str) -> str:
    """Build a select list of normalized labels, preserving the column names."""
    return ", ".join(f"{label(column)} AS {column}" for column in columns)


def select_trimmed(*columns: str) -> str:
    """Build a select list of trimmed columns, preserving the column names."""
    return ", ".join(f"trim({column}, ' ') AS {column}" for column in columns)


def items(column: str) -> str:
    """Build an expression that splits a comma-separated list into distinct, non-empty labels."""
    parts = f"string_split(coalesce({column}, ''), ',')"
    return (
        f"list_distinct([{label('item')} FOR item IN {parts} IF {label('item')} <> ''])"
    )


NORMALIZED_EVENT_TYPE = label("event_type")


def select_counters(*names: str, prefix: str = "") -> str:
    """Build a select list that counts events by type, defaulting to all five counters."""
    return ", ".join(
        f"count(*) FILTER ({NORMALIZED_EVENT_TYPE} = '{name.removesuffix('s')}') AS {prefix}{name}"
        for name in names or ALL_COUNTERS
    )


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half up to two decimals using integer arithmetic."""
    return f"((20000 * ({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)) / 1e2"


CTR = f"{percent('clicks', 'impressions')} AS ctr_percent"
CTR_COUNTERS = select_counters("impressions", "clicks")

RISK_LEVEL = """
    CASE WHEN impressions > 0 AND 100 * clicks >= impressions THEN 'Low'
         WHEN impressions > 0 AND 200 * clicks >= impressions THEN 'Medium'
         ELSE 'High' END AS risk_level"""
RISK_REASON = """
    CASE risk_level WHEN 'Low' THEN 'Healthy performance' WHEN 'Medium' THEN 'Low CTR (<1%)'
         ELSE if(impressions = 0, 'No impressions', 'Very low CTR (<0.5%)') END AS reason"""

CAMPAIGN_EVENTS = "ad_events JOIN ads USING (ad_id) JOIN campaigns USING (campaign_id)"
CAMPAIGNS_LEFT_JOIN_EVENTS = (
    "campaigns LEFT JOIN ads USING (campaign_id) LEFT JOIN ad_events USING (ad_id)"
)
USERS_LEFT_JOIN_EVENTS = "users LEFT JOIN ad_events USING (user_id)"
VALID_USER_EVENTS = (
    "(FROM ad_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)"
)
EVENTS_WITH_FEED = """(
    FROM ad_events
    UNION ALL
    SELECT DISTINCT * EXCLUDE (received_at) FROM event_feed ANTI JOIN ad_events USING (event_id)
)"""
LATEST_SPEND = """(
    FROM campaign_spend
    WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, spend_date ORDER BY reported_at DESC, report_id DESC
    ) = 1
)"""
CONVERSION_ENTRIES = f"""(
    FROM ad_events LEFT JOIN (SELECT DISTINCT * FROM conversion_values) USING (event_id)
    WHERE {NORMALIZED_EVENT_TYPE} = 'conversion'
)"""
TOTAL_AMOUNT = "coalesce(sum(amount), 0)::DECIMAL(24, 2)"
