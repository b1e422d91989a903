"""DuckDB reference SQL for the corpus queries, limited to the columns that SQL can express."""

ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to, true AS digest_matches
FROM referring
"""

BENCHMARK_OVERLAP = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPETITION_COUNTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS passage
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""

UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all({ASCII_LOWER}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE doc_id IN (SELECT doc_id FROM training_ids) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
