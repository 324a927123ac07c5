SELECT count(*) FILTER (sells) AS sales_employees,
       count(*) FILTER (sells AND {yes: quota_carrying}) AS quota_carriers,
       count(ramp_target_days) FILTER (sells) AS with_ramp_target,
       count(ramp_actual_days) FILTER (sells) AS with_ramp_actual,
       with_ramp_actual / nullif(sales_employees, 0) AS ramp_actual_share,
       count(*) FILTER (sells AND {fold: status} = 'terminated') AS sales_terminated,
       sales_terminated / nullif(sales_employees, 0) AS sales_terminated_share,
       count(manager_change_date) AS with_manager_change,
       with_manager_change / nullif(count(*), 0) AS manager_change_share
FROM (SELECT *, {fold: department} = 'growth' AS sells FROM bronze_employees)
