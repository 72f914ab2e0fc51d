WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT row, is_item, id, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER ten AS run FROM words
    WINDOW ten AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT row, is_item, id, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM runs, (SELECT DISTINCT least(size, 10) AS width FROM words WHERE is_item)
    WHERE width <= len(run) AND (NOT is_item OR width = least(size, 10))
), hits AS (
    SELECT doc.row, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row) WHERE NOT is_item GROUP BY row
