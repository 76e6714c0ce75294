"""DuckDB reference queries that define the expected output of the import jobs in tests."""

from __future__ import annotations

# SQL cast template for each column type. Each yields null if the field's format is invalid.
_CAST_TEMPLATES = {
    "text": "{0}",
    "int": "if(regexp_full_match({0}, '[+-]?[0-9]+'), try_cast({0} AS INTEGER), NULL)",
    "id": "if(regexp_full_match({0}, '[+-]?[0-9]+'), try_cast({0} AS BIGINT), NULL)",
    "money": "if(regexp_full_match({0}, '[+-]?[0-9]+([.][0-9]+)?'), "
    "try_cast(try_cast({0} AS DECIMAL(38, 2)) AS DECIMAL(14, 2)), NULL)",
    "date": r"if(regexp_full_match({0}, '\d\d?-\d\d?-\d\d\d\d'), "
    "try_strptime({0}, '%d-%m-%Y')::DATE, NULL)",
    "time": r"if(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'), "
    "try_strptime({0}, '%Y-%m-%d %H:%M:%S'), NULL)",
}


def _build_parse_query(source_table: str, **column_types: str) -> str:
    """Build a query for each data line's file name, typed columns and ``well_formed`` flag."""
    fields = {
        name: f"fields[{position}]"
        for position, name in enumerate(column_types, start=1)
    }
    cast_exprs = [
        f"{_CAST_TEMPLATES[column_type].format(fields[name])} AS {name}"
        for name, column_type in column_types.items()
    ]
    cast_checks = [
        f"({field_expr} IS NULL) = ({name} IS NULL)"
        for name, field_expr in fields.items()
    ]
    return rf"""
        SELECT file_name, line_no, {", ".join(cast_exprs)},
               len(fields) = {len(column_types)} AND {" AND ".join(cast_checks)} AS well_formed
        FROM (
            SELECT file_name, line_no, [
                nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), '\N')
                FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ] AS fields
            FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM {source_table})
            WHERE line_no <> 1 AND line <> ''
        )"""


def _build_load_query(parse_query: str) -> str:
    return f"SELECT * EXCLUDE (file_name, line_no, well_formed) FROM ({parse_query}) WHERE well_formed"


PARSED_EVENT_LINES = _build_parse_query(
    "ad_events_csv",
    event_id="id",
    ad_id="id",
    user_id="text",
    timestamp="time",
    day_of_week="text",
    time_of_day="text",
    event_type="text",
)

LOAD_AD_EVENTS = _build_load_query(PARSED_EVENT_LINES)

LOAD_USERS = _build_load_query(
    _build_parse_query(
        "users_csv",
        user_id="text",
        user_gender="text",
        user_age="int",
        age_group="text",
        country="text",
        location="text",
        interests="text",
    )
)

LOAD_CAMPAIGNS = _build_load_query(
    _build_parse_query(
        "campaigns_csv",
        campaign_id="id",
        name="text",
        start_date="date",
        end_date="date",
        duration_days="int",
        total_budget="money",
    )
)

LOAD_ADS = _build_load_query(
    _build_parse_query(
        "ads_csv",
        ad_id="id",
        campaign_id="id",
        ad_platform="text",
        ad_type="text",
        target_gender="text",
        target_age_group="text",
        target_interests="text",
    )
)

STRICT_EVENT_IMPORT = f"""
    WITH lines AS (
        SELECT *, count(event_id) FILTER (well_formed) OVER (PARTITION BY event_id) AS uses
        FROM (SELECT DISTINCT * FROM ({PARSED_EVENT_LINES}))
    )
    SELECT file_name,
           count(line_no) AS data_lines,
           count(*) FILTER (NOT well_formed) AS malformed_lines,
           count(*) FILTER (well_formed AND (
               event_id IS NULL OR ad_id IS NULL
               OR length(trim(user_id, ' ')) > 50 OR length(trim(event_type, ' ')) > 30
               OR length(trim(day_of_week, ' ')) > 20 OR length(trim(time_of_day, ' ')) > 20
           )) AS invalid_rows,
           count(*) FILTER (well_formed AND uses > 1) AS repeated_rows,
           if(malformed_lines + invalid_rows + repeated_rows = 0, 'loaded', 'refused') AS status,
           if(status = 'loaded', data_lines, 0) AS loaded_rows
    FROM (SELECT DISTINCT file_name FROM ad_events_csv) LEFT JOIN lines USING (file_name)
    GROUP BY file_name"""

UPSERT_IMPORTED_USERS = f"""
    WITH delivered AS (
        FROM (SELECT DISTINCT * FROM ({LOAD_USERS}))
        QUALIFY count(user_id) OVER (PARTITION BY user_id) = 1
    ), changed AS (FROM delivered EXCEPT FROM users)
    SELECT *, if(user_id IN (SELECT user_id FROM users), 'updated', 'inserted') AS action
    FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM users ANTI JOIN changed USING (user_id)"""
