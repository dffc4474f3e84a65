SELECT *
FROM (VALUES ('0-4', 0, 4), ('5-11', 5, 11), ('12-17', 12, 17), ('18-29', 18, 29), ('30-39', 30, 39),
             ('40-49', 40, 49), ('50-59', 50, 59), ('60+', 60, 999)) AS bands(age_band, youngest, oldest)
