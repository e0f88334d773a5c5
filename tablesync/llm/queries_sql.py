"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DEDUP = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS compared
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(compared) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY compared)
"""

QUALITY_RULES = r"""
WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER next AS second, lead(word, 2) OVER next AS third
    FROM placed
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM (SELECT doc_id, place, unnest([0, 1, 2]) AS step FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND 4 * n_symbols <= n_words
           AND 3 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 3 * len(regexp_extract_all(body, '[0-9]')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 3 * n_dup_lines <= 2 * len(lines) AS kept
FROM texts LEFT JOIN covered USING (doc_id)
"""
