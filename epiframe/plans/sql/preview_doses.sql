-- uses: typed_doses
SELECT row_number() OVER (ORDER BY co_documento, dt_vacina NULLS FIRST, ds_vacina, sg_uf_paciente NULLS FIRST,
                                   nu_idade_paciente NULLS FIRST)::INTEGER AS pos,
       co_documento, dt_vacina, ds_vacina, sg_uf_paciente, nu_idade_paciente
FROM typed_doses
WHERE is_influenza
QUALIFY pos <= 100
