-- uses: summary_metrics
SELECT * FROM summary_metrics
