-- uses: typed_doses
SELECT dt_vacina, nu_idade_paciente, ds_vacina, co_dose_vacina, ds_dose_vacina, sg_uf_paciente, co_municipio_paciente,
       tp_sexo_paciente, co_raca_cor_paciente, co_vacina_categoria_atendimento, ds_vacina_categoria_atendimento,
       co_vacina_grupo_atendimento, ds_vacina_grupo_atendimento
FROM typed_doses
WHERE in_period
