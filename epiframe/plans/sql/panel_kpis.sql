-- uses: national_panel
SELECT coalesce(sum(doses), 0)::BIGINT AS doses, coalesce(sum(admissions), 0)::BIGINT AS admissions,
       coalesce(sum(deaths), 0)::BIGINT AS deaths, count(DISTINCT state) AS states
FROM national_panel
