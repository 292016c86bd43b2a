"""DuckDB SQL equivalents of the queries in ``students``."""

# DuckDB only parses standard JSON, so each message is normalized token by token: single quotes become double quotes,
# unquoted field names are quoted, and numbers become strings prefixed with U+0001 to preserve their original text.
_MEMBERS = r"""
tokens AS (
    SELECT seq, arrival_ms, regexp_extract_all(
        value, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[\pL\pN_$@#*+-]+\s*:|[0-9A-Za-z.+-]+|.') AS tokens
    FROM student_messages),
standard AS (
    SELECT seq, arrival_ms, array_to_string(list_transform(tokens, lambda t: CASE
        WHEN len(t) > 1 AND t[1] = '"' THEN regexp_replace(t, '(\\[^''])|\\('')', '\1\2', 'g')
        WHEN len(t) > 1 AND t[1] = '''' THEN '"' || array_to_string(list_transform(
            regexp_extract_all(t[2:-2], '(?s)\\.|.'),
            lambda c: CASE c WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE c END), '') || '"'
        WHEN len(t) > 1 AND t[-1] = ':' THEN '"' || regexp_replace(t, '\s*:$', '') || '":'
        WHEN regexp_full_match(t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN '"\u0001' || t || '"'
        WHEN regexp_full_match(t, '[0-9A-Za-z.+-]+') AND t NOT IN ('true', 'false', 'null') THEN '?'
        ELSE t END), '') AS text,
        regexp_matches(array_to_string(list_transform(tokens, lambda t: t[1]), ''), ',\s*[\]}]') AS trailing_comma
    FROM tokens),
objects AS MATERIALIZED (
    SELECT seq, arrival_ms, text FROM standard
    WHERE NOT trailing_comma AND CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END),
members AS (
    SELECT seq, arrival_ms, member.key AS field,
           CASE WHEN member.type <> 'VARCHAR' THEN lower(member.type)
                WHEN starts_with(member.value ->> '$', chr(1)) THEN 'number' ELSE 'string' END AS kind,
           ltrim(member.value ->> '$', chr(1)) AS content
    FROM objects, json_each(text) AS member
    QUALIFY row_number() OVER (PARTITION BY seq, member.key ORDER BY member.id DESC) = 1)"""

VALID_STUDENTS = rf"""{_MEMBERS},
checked AS (
    SELECT *, CASE WHEN regexp_full_match(content, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    AND TRY_CAST(content AS DECIMAL(38, 27)) % 1 = 0
                   THEN TRY_CAST(TRY_CAST(content AS DOUBLE) AS INTEGER) END AS whole,
           field IN ('id', 'age') AND whole IS NULL
           OR field IN ('name', 'password') AND kind IN ('array', 'object') AS is_bad
    FROM members WHERE kind <> 'null'),
valid_students AS (
    SELECT seq, objects.arrival_ms,
           coalesce(max(whole) FILTER (field = 'id'), 0) AS id,
           max(content) FILTER (field = 'name') AS name,
           max(content) FILTER (field = 'password') AS password,
           coalesce(max(whole) FILTER (field = 'age'), 0) AS age
    FROM objects LEFT JOIN checked USING (seq)
    GROUP BY seq, objects.arrival_ms HAVING count(*) FILTER (is_bad) = 0)"""

DECODE_STUDENT_MESSAGES = f"""
WITH {VALID_STUDENTS}
SELECT seq, id, name, password, age, id IS NOT NULL AS valid
FROM student_messages LEFT JOIN valid_students USING (seq)"""

STUDENT_FIELD_PROFILE = f"""
WITH {_MEMBERS}
SELECT field, kind, count(*) AS messages, min(arrival_ms) AS first_arrival_ms,
       field IN ('id', 'name', 'password', 'age') AS known
FROM members GROUP BY field, kind"""

STUDENT_LOAD_JOB = (
    f"WITH {VALID_STUDENTS} SELECT id, name, password, age FROM valid_students"
)

STUDENT_BULK_INSERT = (
    f"{STUDENT_LOAD_JOB} UNION ALL SELECT id, name, password, age FROM students"
)

STUDENT_UPSERT_STREAM = f"""
WITH {VALID_STUDENTS}
SELECT id, name, password, age, CASE WHEN id IN (SELECT id FROM students) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM valid_students QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ms DESC, seq DESC) = 1
UNION ALL
SELECT id, name, password, age, 'untouched' FROM students WHERE id NOT IN (SELECT id FROM valid_students)"""

STUDENT_TABLE_DEDUP = """
SELECT id, name, password, age, count(*) AS copies, count(*) OVER (PARTITION BY id) AS versions
FROM students GROUP BY id, name, password, age"""

STUDENT_LOAD_RECONCILE = f"""
WITH {VALID_STUDENTS}
SELECT id, name, password, age, count(*) FILTER (is_sent) AS sent, count(*) FILTER (NOT is_sent) AS stored
FROM (SELECT id, name, password, age, true AS is_sent FROM valid_students
      UNION ALL SELECT id, name, password, age, false FROM students)
GROUP BY id, name, password, age HAVING sent <> stored"""

STUDENT_CHANGE_HISTORY = f"""
WITH {VALID_STUDENTS}, changes AS (
    SELECT * FROM valid_students WINDOW arrivals AS (PARTITION BY id ORDER BY arrival_ms, seq)
    QUALIFY name IS DISTINCT FROM lag(name) OVER arrivals OR password IS DISTINCT FROM lag(password) OVER arrivals
            OR age IS DISTINCT FROM lag(age) OVER arrivals)
SELECT id, row_number() OVER arrivals AS version, name, password, age,
       arrival_ms AS from_ms, lead(arrival_ms) OVER arrivals AS to_ms
FROM changes WINDOW arrivals AS (PARTITION BY id ORDER BY arrival_ms, seq)"""
