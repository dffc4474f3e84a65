SELECT *,
       sp_cidpri[:3] IN ('J10', 'J11') AS narrow,
       regexp_matches(sp_cidpri, '^J(09|1[0-8])') AS broad,
       CASE WHEN regexp_full_match(sp_dtinter, '[0-9]{8}') AND sp_dtinter[:4] <> '0000'
            THEN try_strptime(sp_dtinter, '%Y%m%d')::DATE END AS event_date,
       event_date BETWEEN DATE '2025-05-01' AND DATE '2026-05-31' AS in_period
FROM admissions
