WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS turn,
           list_sort(list_distinct(regexp_extract_all(lower(line), '[\pL\pN\pM]+'))) AS words
    FROM lines
), first_sets AS (
    SELECT min(turn) AS turn, words FROM ordered WHERE len(words) > 0 GROUP BY words
), members AS (
    SELECT turn, len(words) AS size, unnest(words) AS word FROM first_sets
), matched AS (
    SELECT later.turn
    FROM members later JOIN members earlier
        ON later.word = earlier.word AND earlier.turn < later.turn
        AND 4 * earlier.size <= 5 * later.size AND 4 * later.size <= 5 * earlier.size
    GROUP BY later.turn, earlier.turn, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, len(words) = 0 OR turn IN (SELECT turn FROM first_sets EXCEPT SELECT turn FROM matched) AS kept
    FROM ordered
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (kept), '') END AS text,
       count(line)::INTEGER AS lines, (count(line) FILTER (NOT kept))::INTEGER AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
