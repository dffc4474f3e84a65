-- Only records without a smaller neighbour can name a family, so the search starts from those alone.
WITH RECURSIVE records AS (
    SELECT co_documento, max(dt_entrada_rnds) AS entered_at FROM doses GROUP BY ALL
), claims AS (
    SELECT co_documento AS one, co_troca_documento AS other
    FROM doses
    WHERE co_troca_documento <> co_documento AND co_troca_documento IN (SELECT co_documento FROM records)
), links AS (
    SELECT one, other FROM claims UNION SELECT other, one FROM claims
), reach AS (
    SELECT one AS origin, one AS co_documento FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reach JOIN links ON one = co_documento WHERE other > origin
), families AS (
    SELECT co_documento, min(origin) AS family_id FROM reach GROUP BY ALL
)
SELECT co_documento, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       row_number() OVER (PARTITION BY family_id
                          ORDER BY entered_at DESC NULLS LAST, co_documento DESC) = 1 AS is_newest
FROM families JOIN records USING (co_documento)
