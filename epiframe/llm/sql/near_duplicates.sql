WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN\pM]+') AS words
    FROM documents
), starts AS (
    SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM worded
), bags AS (
    SELECT doc_id, greatest(len(words) - 4, 1) AS size, count(*) AS weight,
           CASE WHEN len(words) = 0 THEN text ELSE array_to_string(words[start:start + 4], ' ') END AS shingle
    FROM starts
    GROUP BY ALL
), links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM bags own JOIN bags other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 9 * sum(least(own.weight, other.weight)) >= 4 * (own.size + other.size)
), reached AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, min(other_id) AS class_id, min(other_id) < doc_id AS is_duplicate FROM reached GROUP BY doc_id
