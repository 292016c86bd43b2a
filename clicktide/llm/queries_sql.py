"""DuckDB reference SQL for the expected results of ``queries``, or for their leading columns."""

_WORDS = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM (SELECT query.vec_id AS query_id, other.vec_id,
             CAST(list_dot_product(query.vector, other.vector) AS BIGINT) AS score
      FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0)
QUALIFY rank <= 10"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item_id, width, words[start : start + width - 1] AS phrase
        FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS start FROM items WHERE width > 0)),
    places AS (
        SELECT doc_id, unnest(generate_series(1, len(words))) AS start,
               unnest(list_transform(generate_series(1, len(words)), lambda i: words[i : i + width - 1])) AS phrase
        FROM texts, (SELECT DISTINCT width FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS found
        FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
              FROM places JOIN windows USING (phrase))
        GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

LINK_COUNTS = f"""
WITH texts AS (SELECT doc_id, text, {_WORDS} AS words FROM (SELECT doc_id, lower(text) AS text FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(generate_series(1, greatest(len(words) - 4, 1)), lambda i:
            CASE WHEN len(words) > 0 THEN array_to_string(words[i : i + 4], ' ')
                 ELSE coalesce(text, '') END)) AS shingle
        FROM texts),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))
SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id"""
