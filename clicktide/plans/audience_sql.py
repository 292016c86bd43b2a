"""Brute-force DuckDB reference SQL for the exact queries in ``audience``."""

from clicktide.plans.shared_sql import CLICKS, window_end

_MEMBERS = (
    f"{CLICKS}, members AS MATERIALIZED (SELECT DISTINCT ad_id, dev_id FROM clicks)"
)

AD_AUDIENCE_OVERLAP = f"""
WITH {_MEMBERS}, sized AS (SELECT *, count(*) OVER (PARTITION BY ad_id) AS size FROM members)
SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, count(*) AS shared_devices, count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized AS a JOIN sized AS b ON a.dev_id = b.dev_id AND a.ad_id < b.ad_id
GROUP BY a.ad_id, b.ad_id, a.size, b.size"""

MAX_REACH_AD_SELECTION = f"""
WITH RECURSIVE {_MEMBERS},
    devices AS MATERIALIZED (SELECT list(ad_id) AS ads FROM members GROUP BY dev_id),
    picks AS (
        SELECT CAST([] AS INTEGER[]) AS picked, CAST(0 AS BIGINT) AS added_devices
        UNION ALL (
            SELECT list_append(picked, ad_id), count(*)
            FROM (SELECT picked, unnest(ads) AS ad_id FROM picks JOIN devices ON NOT list_has_any(ads, picked))
            WHERE len(picked) < 10 GROUP BY picked, ad_id
            QUALIFY row_number() OVER (ORDER BY count(*) DESC, ad_id) = 1))
SELECT CAST(len(picked) AS INTEGER) AS pick_no, picked[-1] AS ad_id, added_devices,
       CAST(sum(added_devices) OVER (ORDER BY len(picked)) AS BIGINT) AS total_devices
FROM picks WHERE len(picked) > 0"""

CO_CLICK_DEVICE_GROUPS = f"""
WITH RECURSIVE {CLICKS},
    moments AS (SELECT DISTINCT ad_id, {window_end("time_ms", 1_000)} AS second_end_ms, dev_id FROM clicks),
    links AS MATERIALIZED (
        SELECT a.dev_id, b.dev_id AS other FROM moments AS a JOIN moments AS b USING (ad_id, second_end_ms)
        WHERE a.dev_id <> b.dev_id GROUP BY ALL HAVING count(DISTINCT ad_id) >= 3),
    reachable AS (
        SELECT dev_id, dev_id AS reached FROM links
        UNION SELECT reachable.dev_id, other FROM reachable JOIN links ON reached = links.dev_id)
SELECT dev_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY dev_id"""

AD_REACH_WITHOUT_LOCKSTEP = f"""
WITH {_MEMBERS}
SELECT ad_id, count(*) AS device_count, count(group_id) AS lockstep_devices,
       count(DISTINCT coalesce(group_id, dev_id)) AS adjusted_count
FROM members LEFT JOIN ({CO_CLICK_DEVICE_GROUPS}) USING (dev_id) GROUP BY ad_id"""
