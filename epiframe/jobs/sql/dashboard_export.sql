-- uses: overview_report, outcome_trend_report, gap_report, yearly_comparison, yearly_dose_breakdown
-- uses: demographic_report, campaign_timeline, region_month_pivot, age_histogram, age_five_numbers
-- uses: top_priority_groups
SELECT 'overview' AS chart, count(*) AS row_count FROM overview_report
UNION ALL SELECT 'outcome_trends', count(*) FROM outcome_trend_report
UNION ALL SELECT 'gap_ranking', count(*) FROM gap_report
UNION ALL SELECT 'yearly_comparison', count(*) FROM yearly_comparison
UNION ALL SELECT 'yearly_dose_breakdown', count(*) FROM yearly_dose_breakdown
UNION ALL SELECT 'demographics', count(*) FROM demographic_report
UNION ALL SELECT 'campaign_timeline', count(*) FROM campaign_timeline
UNION ALL SELECT 'region_month_matrix', count(*) FROM region_month_pivot
UNION ALL SELECT 'age_histogram', count(*) FROM age_histogram
UNION ALL SELECT 'age_five_numbers', count(*) FROM age_five_numbers
UNION ALL SELECT 'top_priority_groups', count(*) FROM top_priority_groups
