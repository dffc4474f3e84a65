SELECT co_documento, dt_entrada_rnds, dt_vacina, ds_vacina, sg_uf_paciente
FROM (SELECT *, st_documento IS NOT DISTINCT FROM 'cancelado' AS cancelled FROM doses)
QUALIFY NOT cancelled AND 1 = row_number() OVER (
    PARTITION BY co_documento
    ORDER BY dt_entrada_rnds DESC NULLS LAST, cancelled DESC, dt_vacina DESC NULLS LAST, ds_vacina DESC NULLS LAST,
             sg_uf_paciente DESC NULLS LAST)
