SELECT *,
       diag_princ[:3] IN ('J10', 'J11') AS narrow,
       regexp_matches(diag_princ, '^J(09|1[0-8])') AS broad,
       CASE WHEN regexp_full_match(dt_inter, '[0-9]{8}') AND dt_inter[:4] <> '0000'
            THEN try_strptime(dt_inter, '%Y%m%d')::DATE END AS event_date,
       CASE WHEN regexp_full_match(dt_saida, '[0-9]{8}') AND dt_saida[:4] <> '0000'
            THEN try_strptime(dt_saida, '%Y%m%d')::DATE END AS discharge_date,
       event_date BETWEEN DATE '2025-05-01' AND DATE '2026-05-31' AS in_period,
       CASE WHEN idade BETWEEN 0 AND 120 THEN idade END AS age
FROM hospital_stays
