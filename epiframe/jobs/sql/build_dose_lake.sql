SELECT ano, mes, uf, count(*) AS rows_read, min(dt_vacina) AS min_dt, max(dt_vacina) AS max_dt FROM doses GROUP BY ALL
