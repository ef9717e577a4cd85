WITH texts AS (
    SELECT DISTINCT true AS is_item, item_id AS id, 0 AS version,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM benchmark
    UNION
    SELECT false, doc_id, hash(text), regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')
    FROM documents
), placed AS (
    SELECT is_item, id, hash(version, words) AS version, least(len(words), 5) AS width, words
    FROM texts
), ahead AS MATERIALIZED (
    SELECT is_item, id, version, width,
           list(word) OVER (PARTITION BY is_item, id, version ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS next_words
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM placed)
), of_items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, version) AS item_shingles
    FROM (SELECT DISTINCT id AS item_id, version, next_words AS shingle
          FROM ahead WHERE is_item AND len(next_words) = width)
), of_documents AS (
    SELECT DISTINCT id AS doc_id, version, next_words[:wanted] AS shingle
    FROM ahead, (SELECT DISTINCT len(shingle) AS wanted FROM of_items)
    WHERE NOT is_item
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles,
       count(*) / item_shingles AS containment
FROM of_documents JOIN of_items USING (shingle)
GROUP BY doc_id, of_documents.version, item_id, of_items.version, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
