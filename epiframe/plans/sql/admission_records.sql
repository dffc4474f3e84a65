-- uses: typed_admissions
SELECT ano AS source_year, uf AS state, sp_naih AS n_aih, sp_cidpri AS icd_code, event_date, sp_m_pac AS municipality
FROM typed_admissions
