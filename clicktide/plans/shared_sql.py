"""DuckDB CTEs and expressions shared by the ``*_sql`` modules."""

from __future__ import annotations


def window_end(time_expr: str, size_ms: int = 3_600_000, offset_ms: int = 0) -> str:
    return f"({time_expr} - (({time_expr} - {offset_ms}) % {size_ms} + {size_ms}) % {size_ms} + {size_ms})"


def decoded_lines(table: str, key_col: str, key_type: str, text_col: str) -> str:
    """Build SQL that parses a topic's ``key,text,time_ms`` messages into typed fields and an error column."""
    return f"""
    SELECT seq, shard, arrival_ms, value, error,
           CASE WHEN error IS NULL THEN first_number END AS {key_col},
           CASE WHEN error IS NULL THEN parts[2] END AS {text_col},
           CASE WHEN error IS NULL THEN last_number END AS time_ms
    FROM (
        SELECT *, string_split(value, ',') AS parts,
               CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+')
                    THEN TRY_CAST(parts[1] AS {key_type}) END AS first_number,
               CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+')
                    THEN TRY_CAST(parts[3] AS BIGINT) END AS last_number,
               CASE WHEN value IS NULL OR value = '' THEN 'empty'
                    WHEN len(parts) < 3 THEN 'too_few_fields'
                    WHEN first_number IS NULL THEN 'bad_id'
                    WHEN last_number IS NULL THEN 'bad_time' END AS error
        FROM {table})"""


def with_next_view(views: str, order_by: str = "time_ms, seq") -> str:
    """Build SQL that pairs each view with the user's next view and flags inactivity through the alert deadline."""
    return f"""
    SELECT *, lead(time_ms) OVER in_time AS next_ms, lead(is_shop) OVER in_time AS next_is_shop,
           coalesce(next_ms > alert_ms, true) AS silent
    FROM {views} WINDOW in_time AS (PARTITION BY user_id ORDER BY {order_by})"""


EARLIER_ARRIVALS = (
    "(ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

_VIEW_LABELS = (
    "page IS NOT DISTINCT FROM 'shop_page' AS is_shop, time_ms + 120000 AS alert_ms"
)

CLICK_LINES = (
    f"click_lines AS ({decoded_lines('click_messages', 'ad_id', 'INTEGER', 'dev_id')})"
)

VIEW_LINES = (
    f"view_lines AS ({decoded_lines('view_messages', 'user_id', 'BIGINT', 'page')})"
)

CLICKS = f"""clicks AS (
    SELECT DISTINCT *, {window_end("time_ms")} AS window_end_ms FROM ad_clicks
    WHERE ad_id IS NOT NULL AND dev_id IS NOT NULL AND time_ms IS NOT NULL)"""

TOPIC_CLICKS = f"""{CLICK_LINES}, topic_clicks AS (
    SELECT * EXCLUDE (value, error), {window_end("time_ms")} AS window_end_ms FROM click_lines WHERE error IS NULL)"""

VIEWS = f"""views AS (
    SELECT DISTINCT *, {_VIEW_LABELS} FROM page_views WHERE user_id IS NOT NULL AND time_ms IS NOT NULL)"""

TOPIC_VIEWS = f"""{VIEW_LINES}, topic_views AS (
    SELECT * EXCLUDE (value, error), {_VIEW_LABELS} FROM view_lines WHERE error IS NULL)"""

ALERTS = f"""{VIEWS}, followed AS ({with_next_view("views")}),
    alerts AS (SELECT * FROM followed WHERE silent AND NOT is_shop)"""
