-- uses: typed_doses
SELECT * FROM typed_doses WHERE in_period AND is_influenza
