-- The words of each document that lie in 13-word passages of benchmark items. A shorter item is one passage.
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
passages AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[place:place + 12], ' ')
                   FOR place IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM texts
    WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[place:place + width - 1], ' ')
                   FOR place IN range(1, len(words) - width + 2)]) AS passage
    FROM texts
    JOIN (SELECT DISTINCT width FROM passages) ON width <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word
          FROM windows JOIN passages USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
