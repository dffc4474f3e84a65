SELECT * FROM hospital_stays WHERE regexp_matches(diag_princ, '^J(09|1[0-8])')
