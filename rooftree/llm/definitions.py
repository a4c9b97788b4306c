"""What some queries return, stated a second time in plain SQL for DuckDB. The tests compare the two."""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), spaced AS (
    SELECT is_item, id, regexp_replace(
        lower(text),
        '[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{9FFF}'
            || '\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]',
        ' \0 ', 'g'
    ) AS text
    FROM texts
), worded AS (
    SELECT is_item, id, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+') AS words FROM spaced
), windows AS (
    SELECT is_item, id, unnest(list_zip(words, words[2:], words[3:], words[4:], words[5:], true)) AS five FROM worded
), short_items AS (
    SELECT id, array_to_string(words, ' ') AS shingle FROM worded WHERE is_item AND len(words) BETWEEN 1 AND 4
), shingles AS (
    SELECT is_item, id, concat_ws(' ', five[1], five[2], five[3], five[4], five[5]) AS shingle FROM windows
    UNION SELECT true, id, shingle FROM short_items
    UNION SELECT false, docs.id, shingle
    FROM (SELECT id, ' ' || array_to_string(words, ' ') || ' ' AS padded FROM worded WHERE NOT is_item) AS docs
    JOIN short_items ON contains(padded, ' ' || shingle || ' ')
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT shingles.id AS doc_id, count(*) / items.size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY shingles.id, items.id, items.size
    HAVING containment >= 0.8::DOUBLE
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
