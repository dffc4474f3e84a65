-- uses: national_panel, panel_kpis
WITH labelled AS (
    SELECT *, unnest(['period', 'state']) AS level, unnest([printf('%04d-%02d', year, month), state]) AS label
    FROM national_panel
)
SELECT 'total' AS level, 'all' AS label, * FROM panel_kpis
UNION ALL
SELECT level, label, sum(doses)::BIGINT, sum(admissions)::BIGINT, sum(deaths)::BIGINT, count(DISTINCT state)
FROM labelled
WHERE label IS NOT NULL
GROUP BY level, label
