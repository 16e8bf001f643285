"""Plain-SQL statements (DuckDB) of what corpus jobs return, where SQL can state it."""

FILTER_INTERACTIONS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failed AS (
    SELECT d.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           [len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            d.doc_id > min(d.doc_id) OVER (PARTITION BY text)] AS fails
    FROM docs d LEFT JOIN labels l ON l.doc_id = d.doc_id
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), kinds AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failed GROUP BY part, fails
), steps AS (
    SELECT part, filter_order, step::INTEGER AS step, substr(filter_order, step::INTEGER, 1) AS letter, n, good, toxic,
           fails[ascii(substr(filter_order, step::INTEGER, 1)) - 64] AS own,
           len(list_filter(range(1, step), lambda s: fails[ascii(substr(filter_order, s::INTEGER, 1)) - 64])) > 0 AS gone,
           len(list_filter(fails, lambda f: f)) AS n_fails
    FROM kinds, orders, range(1, 6) AS r(step)
), totals AS (
    SELECT part, filter_order, step, letter,
           coalesce(sum(n) FILTER (NOT gone AND NOT own), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (own AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (own AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (own AND n_fails = 1), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (own AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (own AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM totals
"""
