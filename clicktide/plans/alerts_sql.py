"""DuckDB reference SQL for the queries in ``alerts``."""

from clicktide.plans.shared_sql import (
    ALERTS,
    CLICKS,
    EARLIER_ARRIVALS,
    TOPIC_VIEWS,
    VIEWS,
    window_end,
    with_next_view,
)


def _with_next_arrival(views: str) -> str:
    return f"""
    SELECT *, greatest(alert_ms, arrival_ms) AS due_ms, lead(is_shop) OVER arrivals AS next_is_shop,
           coalesce(lead(arrival_ms) OVER arrivals <= due_ms, false) AS superseded
    FROM {views} WINDOW arrivals AS (PARTITION BY user_id ORDER BY arrival_ms, seq)"""


def _overdue_views_sql(views: str) -> str:
    return f"""
    FROM {views} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms DESC, seq DESC) = 1
        AND NOT is_shop AND alert_ms < epoch_ms(now())"""


EVENT_TIME_ALERT_JOB = f"""
WITH {TOPIC_VIEWS}
SELECT user_id, alert_ms FROM ({with_next_view("topic_views")})
WHERE silent AND NOT is_shop AND alert_ms < (SELECT max(time_ms) FROM topic_views)"""

WALL_CLOCK_ALERT_JOB = f"""
WITH {TOPIC_VIEWS}
SELECT seq, user_id, alert_ms, due_ms AS fired_ms FROM ({_with_next_arrival("topic_views")})
WHERE NOT is_shop AND NOT superseded AND due_ms <= (SELECT max(arrival_ms) FROM view_messages)"""

WALL_CLOCK_ALERT_LIVE = f"WITH {TOPIC_VIEWS} SELECT seq, user_id, alert_ms {_overdue_views_sql('topic_views')}"

WALL_CLOCK_ALERT_CATCH_UP = (
    f"WITH {VIEWS} SELECT user_id, alert_ms {_overdue_views_sql('views')}"
)

NO_SHOP_WITHIN_TIMEOUT_STREAM = f"""
WITH {VIEWS}
SELECT seq, user_id, alert_ms FROM views AS viewed
WHERE NOT is_shop AND alert_ms < (SELECT max(time_ms) FROM views) AND NOT EXISTS (
    SELECT 1 FROM views AS shop
    WHERE shop.is_shop AND shop.user_id = viewed.user_id AND shop.time_ms BETWEEN viewed.time_ms AND viewed.alert_ms)"""

HOURLY_ALERTED_USERS_STREAM = f"""
WITH {ALERTS}
SELECT {window_end("alert_ms")} AS window_end_ms, count(*) AS alerts, count(DISTINCT user_id) AS alerted_users
FROM alerts WHERE window_end_ms < (SELECT max(time_ms) FROM views) GROUP BY ALL"""

INACTIVITY_ALERTS_BACKFILL = f"WITH {ALERTS} SELECT user_id, alert_ms, page FROM alerts"

WALL_CLOCK_ALERTS_REPLAY = f"""
WITH {VIEWS}
SELECT seq, user_id, alert_ms,
       CASE WHEN superseded AND next_is_shop THEN 'cancelled' WHEN superseded THEN 'replaced'
            WHEN due_ms > last_ms THEN 'pending' ELSE 'fired' END AS outcome,
       CASE WHEN outcome = 'fired' THEN due_ms END AS fired_ms
FROM (SELECT *, (SELECT max(arrival_ms) FROM page_views) AS last_ms FROM ({_with_next_arrival("views")}))
WHERE NOT is_shop"""

WATERMARK_ALERTS_REPLAY = f"""
WITH {VIEWS},
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY arrival_ms, seq) AS place,
               coalesce(time_ms > max(time_ms) OVER {EARLIER_ARRIVALS}, true) AS moves_clock
        FROM views),
    deadlines AS (SELECT *, lead(place) OVER (PARTITION BY user_id ORDER BY place) AS next_place FROM numbered),
    clock AS (SELECT place AS clock_place, arrival_ms AS clock_arrival_ms, time_ms AS clock_ms
              FROM numbered WHERE moves_clock)
SELECT seq, user_id, alert_ms, greatest(arrival_ms, clock_arrival_ms) AS fired_ms
FROM deadlines ASOF JOIN clock ON alert_ms < clock_ms
WHERE NOT is_shop AND coalesce(clock_place < next_place, true)"""

ALERT_CLOCK_DIFFERENCES = f"""
WITH {ALERTS},
    by_event_time AS (SELECT user_id, alert_ms FROM alerts),
    by_wall_clock AS (
        SELECT user_id, alert_ms FROM ({_with_next_arrival("views")}) WHERE NOT is_shop AND NOT superseded)
SELECT *, 'event_time' AS only_by FROM (FROM by_event_time EXCEPT FROM by_wall_clock)
UNION ALL SELECT *, 'wall_clock' FROM (FROM by_wall_clock EXCEPT FROM by_event_time)"""

ALERT_TABLE_MERGE = f"""
WITH {ALERTS}, {TOPIC_VIEWS},
    all_views AS (SELECT *, 0 AS source FROM views UNION ALL BY NAME SELECT *, 1 AS source FROM topic_views),
    before_merge AS (SELECT user_id, alert_ms FROM alerts),
    after_merge AS (
        SELECT user_id, alert_ms FROM ({with_next_view("all_views", "time_ms, source, seq")})
        WHERE silent AND NOT is_shop)
SELECT *, 'added' AS outcome FROM (FROM after_merge EXCEPT FROM before_merge)
UNION ALL SELECT *, 'withdrawn' FROM (FROM before_merge EXCEPT FROM after_merge)"""

SILENT_AD_ALERTS = f"""
WITH {CLICKS}
SELECT ad_id, time_ms + 3600000 AS alert_ms, lead(time_ms) OVER (PARTITION BY ad_id ORDER BY time_ms) AS resumed_ms
FROM (SELECT DISTINCT ad_id, time_ms FROM clicks)
QUALIFY coalesce(resumed_ms > alert_ms, true) AND alert_ms < (SELECT max(time_ms) FROM clicks)"""

EVENTS_INACTIVITY_ALERTS = f"""
WITH timed AS (
    SELECT user_id, event_id, event_type IS NOT DISTINCT FROM 'purchase' AS is_shop,
           {window_end("epoch_us(ts)", 1_000)} // 1000 - 1 AS time_ms, time_ms + 120000 AS alert_ms
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT user_id, alert_ms FROM ({with_next_view("timed", "time_ms, event_id, is_shop")}) WHERE silent AND NOT is_shop"""

OUT_OF_ORDER_ALERT_JOB = f"""
WITH {TOPIC_VIEWS},
    numbered AS (
        SELECT *, row_number() OVER arrivals AS place, max(time_ms) OVER arrivals AS clock_ms
        FROM topic_views WINDOW arrivals AS (ORDER BY arrival_ms, seq)),
    deadlines AS (SELECT *, lead(place) OVER (PARTITION BY user_id ORDER BY place) AS next_place FROM numbered),
    clock AS (SELECT clock_ms AS passed_ms, min(place) AS passed_place FROM numbered GROUP BY ALL)
SELECT 'alert' AS kind, seq, user_id, alert_ms AS event_ms, greatest(clock_ms, passed_ms) AS clock_ms
FROM deadlines ASOF JOIN clock ON alert_ms < passed_ms
WHERE NOT is_shop AND coalesce(passed_place < next_place, true)
UNION ALL SELECT 'out_of_order', seq, user_id, time_ms, clock_ms FROM numbered WHERE time_ms < clock_ms"""
