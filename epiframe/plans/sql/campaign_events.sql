-- Every dated dose, admission and death of the campaign, one per row.
-- uses: campaign_doses, typed_admissions, typed_deaths
SELECT 'dose' AS event, state, municipality, period FROM campaign_doses WHERE dose_date IS NOT NULL
UNION ALL
SELECT 'admission', uf, sp_m_pac, strftime(event_date, '%Y-%m') FROM typed_admissions WHERE narrow AND in_period
UNION ALL
SELECT 'death', uf, codmunres, strftime(event_date, '%Y-%m') FROM typed_deaths WHERE narrow AND in_period
