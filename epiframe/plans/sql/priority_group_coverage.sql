-- uses: campaign_doses
WITH cells AS (
    SELECT year, state, co_vacina_grupo_atendimento AS group_code, 1 AS dose, co_paciente
    FROM campaign_doses
    WHERE year IS NOT NULL
    UNION ALL BY NAME
    SELECT unnest([2025, 2026]) AS year, uf AS state, co_vacina_grupo_atendimento AS group_code,
           ds_vacina_grupo_atendimento AS group_name, populacao_alvo AS target
    FROM care_group_targets
), counted AS (
    SELECT year, state, group_code, max(group_name) AS group_name, max(target) AS target, count(dose) AS doses,
           count(DISTINCT co_paciente) AS people
    FROM cells
    GROUP BY year, state, group_code
)
SELECT *, if(target > 0, doses / target * 100, NULL) AS pct, if(target > 0, people / target * 100, NULL) AS people_pct,
       if(target > 0, greatest(target - people, 0), NULL) AS unreached
FROM counted
