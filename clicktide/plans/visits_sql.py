"""DuckDB SQL equivalents of the queries in ``visits``."""

from clicktide.plans.shared_sql import ALERTS, TOPIC_VIEWS, VIEWS

PENDING_VIEWS = f"""
WITH {VIEWS}
SELECT user_id, time_ms AS last_view_ms FROM views
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time_ms DESC, seq DESC) = 1 AND NOT is_shop"""

PENDING_VIEWS_STREAM = f"""
WITH {TOPIC_VIEWS}
SELECT user_id, time_ms AS last_view_ms FROM topic_views
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms DESC, seq DESC) = 1 AND NOT is_shop"""

BROWSING_SESSIONS = f"""
WITH {ALERTS}, numbered AS (
    SELECT *, count(*) FILTER (silent) OVER (PARTITION BY user_id ORDER BY time_ms DESC, seq DESC) AS session_no
    FROM followed)
SELECT user_id, min(time_ms) AS start_ms, max(alert_ms) AS end_ms, count(*) AS views,
       count(*) FILTER (is_shop) AS shop_views, max(page) FILTER (silent) AS last_page,
       bool_or(silent AND NOT is_shop) AS alerted
FROM numbered GROUP BY user_id, session_no"""

PAGE_ALERT_RATES = f"""
WITH {ALERTS}
SELECT page, count(*) AS views, count(*) FILTER (silent) AS alerts,
       count(*) FILTER (NOT silent AND next_is_shop) AS to_shop,
       count(*) FILTER (NOT silent AND NOT next_is_shop) AS to_other, count(*) FILTER (silent) / count(*) AS alert_rate
FROM followed WHERE NOT is_shop GROUP BY page"""

ALERT_FOLLOW_UP = f"""
WITH {ALERTS}, shops AS (SELECT DISTINCT user_id, time_ms AS shop_ms FROM views WHERE is_shop)
SELECT alerts.user_id, alert_ms, next_ms AS returned_ms, shop_ms
FROM alerts ASOF LEFT JOIN shops ON alerts.user_id = shops.user_id AND alert_ms < shop_ms"""

ALERT_TIMEOUT_SWEEP = f"""
WITH {ALERTS},
    timeouts AS (SELECT CAST(unnest([30000, 60000, 120000, 300000, 600000, 1800000]) AS BIGINT) AS timeout_ms)
SELECT timeout_ms, count(user_id) AS alerts, count(DISTINCT user_id) AS alerted_users,
       count(*) FILTER (next_is_shop) AS before_shop
FROM timeouts LEFT JOIN followed ON NOT is_shop AND coalesce(next_ms - time_ms > timeout_ms, true)
GROUP BY timeout_ms"""

PUSH_LIST_WITH_COOLDOWN = f"""
WITH RECURSIVE {ALERTS},
    due AS MATERIALIZED (SELECT user_id, alert_ms FROM alerts),
    pushes AS (
        SELECT user_id, min(alert_ms) AS pushed_ms, CAST(1 AS BIGINT) AS push_no FROM due GROUP BY user_id
        UNION ALL
        SELECT user_id, min(alert_ms), push_no + 1 FROM pushes JOIN due USING (user_id)
        WHERE alert_ms >= pushed_ms + 3600000 GROUP BY user_id, push_no)
SELECT user_id, pushed_ms AS alert_ms, push_no, count(*) - 1 AS suppressed FROM pushes JOIN due USING (user_id)
WHERE due.alert_ms >= pushed_ms AND due.alert_ms < pushed_ms + 3600000 GROUP BY user_id, pushed_ms, push_no"""
