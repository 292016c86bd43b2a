"""DuckDB SQL equivalents of the queries in ``topics``."""

from clicktide.plans.shared_sql import (
    CLICK_LINES,
    VIEW_LINES,
    decoded_lines,
    window_end,
)
from clicktide.plans.students_sql import VALID_STUDENTS

_LINES = f"""{CLICK_LINES}, {VIEW_LINES}, lines AS (
    SELECT 'click_messages' AS topic, seq, shard, arrival_ms, value, time_ms, error FROM click_lines
    UNION ALL SELECT 'view_messages', seq, shard, arrival_ms, value, time_ms, error FROM view_lines)"""

DECODE_CLICK_MESSAGES = (
    f"WITH {CLICK_LINES} SELECT seq, ad_id, dev_id, time_ms, error FROM click_lines"
)

DECODE_VIEW_MESSAGES = (
    f"WITH {VIEW_LINES} SELECT seq, user_id, page, time_ms, error FROM view_lines"
)

STRICT_LINE_CHECK = f"""
WITH {_LINES}, counted AS (
    SELECT *, count(error) OVER (PARTITION BY topic, shard ORDER BY arrival_ms, seq) AS errors FROM lines)
SELECT topic, shard,
       max(seq) FILTER (errors = 1 AND error IS NOT NULL) AS stop_seq,
       max(value) FILTER (errors = 1 AND error IS NOT NULL) AS stop_value,
       count(*) FILTER (errors = 0) AS passed,
       count(*) FILTER (errors > 0 AND error IS NULL) AS blocked
FROM counted GROUP BY topic, shard"""

TOPIC_HEALTH_BY_HOUR = f"""
WITH {_LINES}
SELECT topic, shard, {window_end("arrival_ms")} AS hour_end_ms, count(*) AS messages, count(error) AS rejected,
       count(*) FILTER (arrival_ms - 60000 > time_ms) AS delayed, count(*) FILTER (arrival_ms < time_ms) AS ahead
FROM lines GROUP BY ALL"""

_ALL_TOPICS = f"""{_LINES}, {VALID_STUDENTS},
    faults AS (
        SELECT seq, 'bad_' || arg_min(field, list_position(['id', 'name', 'password', 'age'], field)) AS fault
        FROM checked WHERE is_bad GROUP BY seq),
    messages AS (
        SELECT topic, seq, arrival_ms, value, error FROM lines
        UNION ALL
        SELECT 'student_messages', seq, arrival_ms, value,
               CASE WHEN value IS NULL OR value = '' THEN 'empty'
                    WHEN seq NOT IN (SELECT seq FROM objects) THEN 'not_one_object' ELSE fault END
        FROM student_messages LEFT JOIN faults USING (seq))"""

REJECTED_MESSAGE_REASONS = f"""
WITH {_ALL_TOPICS}
SELECT topic, error, count(*) AS messages, first(seq ORDER BY arrival_ms, seq) AS first_seq,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM messages WHERE error IS NOT NULL GROUP BY topic, error"""

RESENT_MESSAGE_PROFILE = f"""
WITH {_ALL_TOPICS}
SELECT topic, deliveries, count(*) AS distinct_values, max(span_ms) AS longest_span_ms
FROM (SELECT topic, count(*) AS deliveries, max(arrival_ms) - min(arrival_ms) AS span_ms
      FROM messages WHERE error IS NULL GROUP BY topic, value)
GROUP BY topic, deliveries"""

SHARD_STALLS = """
SELECT shard, arrival_ms AS stalled_ms, lead(arrival_ms) OVER (PARTITION BY shard ORDER BY arrival_ms) AS resumed_ms
FROM ad_clicks QUALIFY coalesce(resumed_ms, max(arrival_ms) OVER ()) > stalled_ms + 600000"""

LAND_TOPIC_MESSAGES = """
SELECT topic, seq, shard, arrival_ms, CAST(epoch_ms(arrival_ms) AS DATE) AS arrival_date, value
FROM (SELECT 'click_messages' AS topic, * FROM click_messages
      UNION ALL SELECT 'view_messages', * FROM view_messages
      UNION ALL SELECT 'student_messages', * FROM student_messages)"""


def _retried_lines_sql(topic: str, lines_cte: str, key_type: str) -> str:
    normalized_sql = f"""(
        SELECT seq, shard, arrival_ms, array_to_string(list_transform(
            string_split(value, CASE WHEN contains(value, ',') THEN ',' ELSE chr(9) END),
            lambda part: trim(part, ' ' || chr(9) || chr(10) || chr(13))), ',') AS value
        FROM {lines_cte} WHERE error IS NOT NULL)"""
    return f"""
    SELECT '{topic}' AS topic, seq, error IS NULL AS recovered, CAST(key_id AS BIGINT) AS key_id, item, time_ms
    FROM ({decoded_lines(normalized_sql, "key_id", key_type, "item")})"""


QUARANTINE_REPLAY_JOB = f"""
WITH {CLICK_LINES}, {VIEW_LINES}
{_retried_lines_sql("click_messages", "click_lines", "INTEGER")} UNION ALL {_retried_lines_sql("view_messages", "view_lines", "BIGINT")}"""
