"""DuckDB reference SQL for the queries in ``lateness``."""

from clicktide.plans.shared_sql import CLICKS, EARLIER_ARRIVALS, TOPIC_CLICKS, VIEWS

_MARKED = f"""{CLICKS}, marked AS (
    SELECT *, max(time_ms) OVER {EARLIER_ARRIVALS} AS high_water_ms, high_water_ms - 60000 AS watermark_ms,
           coalesce(watermark_ms > window_end_ms, false) AS late
    FROM clicks)"""

LATE_CLICK_SPLIT = f"WITH {_MARKED} SELECT seq, ad_id, dev_id, time_ms, window_end_ms, watermark_ms, late FROM marked"

LATE_CLICK_REPORT_STREAM = f"""
WITH {TOPIC_CLICKS}
SELECT seq, ad_id, dev_id, time_ms, window_end_ms, max(time_ms) OVER {EARLIER_ARRIVALS} - 60000 AS watermark_ms
FROM topic_clicks QUALIFY watermark_ms > window_end_ms"""

LATE_CLICKS_BY_SLOWEST_SHARD = f"""
WITH {CLICKS}, progress AS (
    SELECT seq, shard, ad_id, window_end_ms,
           max(CASE WHEN shard = watched THEN time_ms END) OVER (
               PARTITION BY watched ORDER BY arrival_ms, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ms
    FROM (SELECT *, unnest((SELECT list(DISTINCT shard) FROM clicks)) AS watched FROM clicks))
SELECT seq, shard, ad_id, window_end_ms, min(progress_ms) - 60000 AS watermark_ms FROM progress
GROUP BY seq, shard, ad_id, window_end_ms HAVING count(progress_ms) = count(*) AND watermark_ms > window_end_ms"""

OUT_OF_ORDER_VIEWS = f"""
WITH {VIEWS}
SELECT seq, user_id, time_ms, max(time_ms) OVER {EARLIER_ARRIVALS} - time_ms AS behind_ms FROM views
QUALIFY behind_ms > 0"""

WINDOW_CLOSE_TIMES = f"""
WITH {_MARKED},
    hours AS (
        SELECT window_end_ms, count(*) FILTER (NOT late) AS on_time_clicks, count(*) FILTER (late) AS late_clicks
        FROM marked GROUP BY ALL),
    leaders AS (SELECT seq, arrival_ms, time_ms FROM marked WHERE coalesce(time_ms > high_water_ms, true))
SELECT window_end_ms, seq AS closing_seq, arrival_ms - window_end_ms AS wait_ms, on_time_clicks, late_clicks
FROM hours ASOF LEFT JOIN leaders ON window_end_ms + 60000 < time_ms"""

REACH_LOST_TO_LATENESS = f"""
WITH {_MARKED}
SELECT window_end_ms, ad_id, count(*) FILTER (late) AS late_clicks,
       count(DISTINCT dev_id) FILTER (NOT late) AS on_time_devices,
       count(DISTINCT dev_id) - on_time_devices AS lost_devices
FROM marked GROUP BY window_end_ms, ad_id HAVING late_clicks > 0"""

WATERMARK_DELAY_SWEEP = f"""
WITH {_MARKED},
    delays AS (SELECT CAST(unnest([0, 10000, 60000, 300000, 1800000, 7200000]) AS BIGINT) AS delay_ms),
    devices AS (
        SELECT delay_ms, count(*) AS clicks, count(*) FILTER (high_water_ms > window_end_ms + delay_ms) AS late
        FROM (SELECT *, unnest((SELECT list(delay_ms) FROM delays)) AS delay_ms FROM marked)
        GROUP BY delay_ms, window_end_ms, ad_id, dev_id)
SELECT delay_ms, CAST(coalesce(sum(late), 0) AS BIGINT) AS late_clicks, count(*) FILTER (late = clicks) AS lost_devices
FROM delays LEFT JOIN devices USING (delay_ms) GROUP BY delay_ms"""
