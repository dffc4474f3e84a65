-- uses: typed_doses
WITH seen AS (
    SELECT *, st_documento IS NOT DISTINCT FROM 'cancelado' AS withdrawn, unnest(['earlier', 'later']) AS release
    FROM typed_doses
), current AS (
    SELECT release, co_documento, state, period, withdrawn,
           coalesce(in_period AND is_influenza AND NOT withdrawn, false) AS counted
    FROM seen
    WHERE release = 'later' OR dt_entrada_rnds < TIMESTAMP '2026-05-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY release, co_documento
        ORDER BY dt_entrada_rnds DESC NULLS LAST, withdrawn DESC, dt_vacina DESC NULLS LAST,
                 ds_vacina DESC NULLS LAST, sg_uf_paciente DESC NULLS LAST)
), compared AS (
    SELECT own.*, other.co_documento IS NULL AS unseen, other.withdrawn AS withdrawn_there,
           NOT coalesce(other.counted AND own.state IS NOT DISTINCT FROM other.state
                        AND own.period IS NOT DISTINCT FROM other.period, false) AS moved
    FROM current own LEFT JOIN current other ON own.co_documento = other.co_documento AND own.release <> other.release
    WHERE own.counted
)
SELECT state, period,
       count(*) FILTER (release = 'earlier') AS doses_before,
       count(*) FILTER (release = 'later' AND unseen) AS new_entries,
       count(*) FILTER (release = 'later' AND moved AND NOT unseen) AS corrected_in,
       count(*) FILTER (release = 'earlier' AND withdrawn_there) AS cancelled,
       count(*) FILTER (release = 'earlier' AND moved AND NOT withdrawn_there) AS corrected_out,
       count(*) FILTER (release = 'later') AS doses_after
FROM compared
GROUP BY state, period
