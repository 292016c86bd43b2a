"""DuckDB reference SQL for the queries in ``reach``."""

from clicktide.plans.shared_sql import (
    CLICKS,
    EARLIER_ARRIVALS,
    TOPIC_CLICKS,
    window_end,
)

_ON_TIME = f"""{TOPIC_CLICKS}, on_time AS (
    SELECT * FROM topic_clicks QUALIFY coalesce(max(time_ms) OVER {EARLIER_ARRIVALS} - 60000 <= window_end_ms, true))"""

_ARCHIVE_AND_TOPIC = f"""{CLICKS}, {TOPIC_CLICKS}, all_clicks AS (
    SELECT *, 'archive' AS origin FROM clicks UNION ALL BY NAME SELECT *, 'topic' AS origin FROM topic_clicks)"""

HOURLY_AD_REACH_JOB = f"""
WITH {_ON_TIME}
SELECT window_end_ms, ad_id, count(DISTINCT dev_id) AS device_count FROM on_time
WHERE window_end_ms < (SELECT max(time_ms) - 60000 FROM topic_clicks) GROUP BY ALL"""

RUNNING_AD_REACH_JOB = f"""
WITH {_ON_TIME}
SELECT window_end_ms, ad_id, count(*) AS device_count, max(first_ms) AS changed_ms
FROM (SELECT window_end_ms, ad_id, dev_id, min(arrival_ms) AS first_ms FROM on_time GROUP BY ALL) GROUP BY ALL"""

DISTINCT_CLICKS_STREAM = (
    f"WITH {CLICKS} SELECT DISTINCT window_end_ms, ad_id, dev_id FROM clicks"
)

LOCAL_DAY_AD_REACH_STREAM = f"""
WITH {CLICKS}
SELECT {window_end("time_ms", 86_400_000, 57_600_000)} AS day_end_ms, ad_id, count(DISTINCT dev_id) AS device_count
FROM clicks WHERE day_end_ms < (SELECT max(time_ms) - 60000 FROM clicks) GROUP BY ALL"""

HOURLY_AD_REACH_BACKFILL = f"""
WITH {CLICKS} SELECT window_end_ms, ad_id, count(DISTINCT dev_id) AS device_count FROM clicks GROUP BY ALL"""

FIRST_CLICKS_PER_HOUR = f"""
WITH {CLICKS}
SELECT window_end_ms, ad_id, dev_id, seq, time_ms, count(*) OVER (PARTITION BY window_end_ms, ad_id, dev_id) AS clicks
FROM clicks QUALIFY row_number() OVER (PARTITION BY window_end_ms, ad_id, dev_id ORDER BY arrival_ms, seq) = 1"""

RUNNING_AD_REACH_HISTORY = f"""
WITH {CLICKS}, firsts AS (
    SELECT * FROM clicks
    QUALIFY row_number() OVER (PARTITION BY window_end_ms, ad_id, dev_id ORDER BY arrival_ms, seq) = 1)
SELECT window_end_ms, ad_id, dev_id, arrival_ms,
       row_number() OVER (PARTITION BY window_end_ms, ad_id ORDER BY arrival_ms, seq) AS device_count
FROM firsts"""

TRAILING_DAY_AD_REACH = f"""
WITH {CLICKS}
SELECT window_end_ms + hour * 3600000 AS window_end_ms, ad_id, count(DISTINCT dev_id) AS device_count
FROM (SELECT *, unnest(range(24)) AS hour FROM clicks) GROUP BY 1, 2"""

AD_REACH_ROLLUP = f"""
WITH {CLICKS}
SELECT day_end_ms, ad_id, count(*) AS clicks, count(DISTINCT dev_id) AS device_count
FROM (SELECT *, {window_end("time_ms", 86_400_000)} AS day_end_ms FROM clicks)
GROUP BY CUBE (day_end_ms, ad_id) HAVING count(*) > 0"""

CUMULATIVE_AD_REACH = f"""
WITH {CLICKS}, hours AS (
    SELECT window_end_ms, ad_id,
           count(DISTINCT dev_id) FILTER (window_end_ms = first_ms) AS new_devices,
           count(DISTINCT dev_id) FILTER (window_end_ms > first_ms) AS returning_devices
    FROM (SELECT *, min(window_end_ms) OVER (PARTITION BY ad_id, dev_id) AS first_ms FROM clicks) GROUP BY ALL)
SELECT *, CAST(sum(new_devices) OVER (PARTITION BY ad_id ORDER BY window_end_ms) AS BIGINT) AS reach_to_date
FROM hours"""

TOP_ADS_PER_HOUR = f"""
WITH {CLICKS},
    ads AS (SELECT window_end_ms, ad_id, count(DISTINCT dev_id) AS device_count FROM clicks GROUP BY ALL),
    hours AS (SELECT window_end_ms, count(DISTINCT dev_id) AS devices FROM clicks GROUP BY ALL)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY device_count DESC, ad_id) AS INTEGER) AS place,
       ad_id, device_count, device_count / devices AS audience_share
FROM ads JOIN hours USING (window_end_ms) QUALIFY place <= 10"""

AD_CLICK_FREQUENCY = f"""
WITH {CLICKS}
SELECT ad_id, frequency, count(*) AS devices,
       CAST(sum(count(*)) OVER (PARTITION BY ad_id ORDER BY frequency DESC) AS BIGINT) AS devices_at_least
FROM (SELECT ad_id, dev_id, count(DISTINCT time_ms) AS frequency FROM clicks GROUP BY ALL) GROUP BY ad_id, frequency"""

EVENTS_HOURLY_DISTINCT_USERS = f"""
SELECT {window_end("epoch_us(ts)", 3_600_000_000)} // 1000 AS window_end_ms, event_type,
       count(DISTINCT user_id) AS user_count
FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL"""

MERGE_CLICKS_INTO_ARCHIVE = f"""
WITH {_ARCHIVE_AND_TOPIC}
SELECT ad_id, dev_id, time_ms, arrival_ms, origin FROM all_clicks
QUALIFY row_number() OVER (PARTITION BY ad_id, dev_id, time_ms ORDER BY origin, arrival_ms) = 1"""

REACH_TABLE_MERGE = f"""
WITH {_ARCHIVE_AND_TOPIC}
SELECT window_end_ms, ad_id, count(DISTINCT dev_id) AS device_count,
       device_count - count(DISTINCT dev_id) FILTER (origin = 'archive') AS added_devices
FROM all_clicks GROUP BY window_end_ms, ad_id"""

HOURLY_REACH_CORRECTIONS_STREAM = f"""
WITH {TOPIC_CLICKS},
    clocked AS (SELECT *, max(time_ms) OVER {EARLIER_ARRIVALS} AS seen_ms FROM topic_clicks),
    firsts AS (
        SELECT *, coalesce(seen_ms > window_end_ms + 60000, false) AS late FROM clocked
        WHERE coalesce(seen_ms <= window_end_ms + 86460000, true)
        QUALIFY row_number() OVER (PARTITION BY window_end_ms, ad_id, dev_id ORDER BY arrival_ms, seq) = 1),
    counted AS (
        SELECT *, count(*) FILTER (late) OVER so_far AS revision, count(*) OVER so_far AS device_count FROM firsts
        WINDOW so_far AS (PARTITION BY window_end_ms, ad_id ORDER BY arrival_ms, seq)),
    on_time AS (SELECT window_end_ms, ad_id, count(*) AS device_count FROM firsts WHERE NOT late GROUP BY ALL),
    clock AS (SELECT arrival_ms, time_ms - 60000 AS watermark_ms FROM clocked WHERE coalesce(time_ms > seen_ms, true))
SELECT window_end_ms, ad_id, revision, device_count, arrival_ms AS emitted_ms FROM counted WHERE late
UNION ALL
SELECT window_end_ms, ad_id, 0, device_count, arrival_ms FROM on_time ASOF JOIN clock ON window_end_ms < watermark_ms"""
