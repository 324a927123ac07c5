SELECT coalesce(j.department, h.department) AS department, coalesce(reqs, 0) AS open_reqs,
       coalesce(heads, 0)::BIGINT AS open_headcount, coalesce(n, 0) AS n_hires, lead_time AS avg_days_to_hire
FROM (SELECT department, count(*) AS reqs, sum(headcount_approved) AS heads
      FROM silver_jobs WHERE status = 'open' GROUP BY department) j
FULL JOIN (SELECT department, count(*) AS n, trunc(avg(days_to_hire))::INT AS lead_time
           FROM valid_hires GROUP BY department) h ON j.department IS NOT DISTINCT FROM h.department
