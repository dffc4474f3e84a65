SELECT * FROM hospital_stays WHERE diag_princ LIKE 'J10%' OR diag_princ LIKE 'J11%'
