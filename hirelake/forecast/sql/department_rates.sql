SELECT a.department AS department_hris, conformed, coalesce(canonical_name, a.department) AS canonical,
       finance_name, current_headcount,
       (SELECT coalesce(sum(hires), 0) FROM monthly_hires h WHERE h.department = matched) AS joined,
       (SELECT coalesce(sum(terminations), 0) FROM monthly_attrition x WHERE x.department = a.department) AS exits,
       (SELECT coalesce(sum(headcount_approved), 0) FROM silver_jobs j
        WHERE status = 'open' AND j.department = matched)::BIGINT AS open_headcount
FROM active_headcount a
LEFT JOIN departments ON hris_name = a.department,
LATERAL (VALUES (false, a.department), (true, coalesce(canonical_name, a.department))) m (conformed, matched)
