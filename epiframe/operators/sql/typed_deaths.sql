SELECT *,
       causabas[:3] IN ('J10', 'J11') AS narrow,
       regexp_matches(causabas, '^J(09|1[0-8])') AS broad,
       CASE WHEN regexp_full_match(dtobito, '[0-9]{8}') AND dtobito[5:] <> '0000'
            THEN try_strptime(dtobito, '%d%m%Y')::DATE END AS event_date,
       event_date BETWEEN DATE '2025-05-01' AND DATE '2026-05-31' AS in_period,
       CASE WHEN regexp_full_match(idade, '[0-3][0-9]{2}') THEN 0
            WHEN regexp_full_match(idade, '4[0-9]{2}') THEN TRY_CAST(idade[2:] AS INTEGER)
            WHEN regexp_full_match(idade, '5[0-9]{2}') THEN TRY_CAST(idade[2:] AS INTEGER) + 100 END AS age
FROM deaths
