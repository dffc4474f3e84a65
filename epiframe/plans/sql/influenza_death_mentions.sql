SELECT causabas[:3] AS underlying_cause, count(*) AS deaths,
       count(*) FILTER (regexp_matches(atestado, '(^|/)J1[01]')) AS mentioning,
       mentioning / count(*) AS share,
       if(underlying_cause IN ('J10', 'J11'), 0, mentioning) AS missed
FROM deaths
GROUP BY underlying_cause
