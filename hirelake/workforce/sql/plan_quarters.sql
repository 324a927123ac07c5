SELECT quarter_label, max(calendar_date) AS quarter_end
FROM dim_date
WHERE calendar_date BETWEEN DATE '2023-07-01' AND DATE '2025-12-31'
GROUP BY quarter_label
