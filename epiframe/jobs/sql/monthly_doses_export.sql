-- uses: doses_by_state_month
SELECT * FROM doses_by_state_month
