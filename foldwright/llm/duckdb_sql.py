"""DuckDB reference SQL that tests use to validate the non-approximate parts of corpus queries."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, ''))::BIGINT AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *,
           CASE WHEN payload_bytes >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
           END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM linked
"""

BASE_QUALITY_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM places
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats
    FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
