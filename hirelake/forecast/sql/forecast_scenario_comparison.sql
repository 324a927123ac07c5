SELECT month_date, b.month_label,
       b.closing_headcount AS base_closing, b.gap_to_target AS base_gap, b.pct_of_target AS base_pct,
       o.closing_headcount AS optimistic_closing, o.gap_to_target AS optimistic_gap, o.pct_of_target AS optimistic_pct,
       p.closing_headcount AS pessimistic_closing, p.gap_to_target AS pessimistic_gap,
       p.pct_of_target AS pessimistic_pct
FROM headcount_forecast b
JOIN headcount_forecast o USING (month_date)
JOIN headcount_forecast p USING (month_date)
WHERE b.scenario = 'Base case' AND o.scenario = 'Optimistic' AND p.scenario = 'Pessimistic'
