SELECT {date_key: d} AS date_key, d AS calendar_date, year(d)::INT AS year, month(d)::INT AS month,
       monthname(d) AS month_name, strftime(d, '%b') AS month_short, quarter(d)::INT AS quarter,
       'Q' || quarter(d) || '_' || year(d) AS quarter_label,
       (1 + count(*) FILTER (dayofweek(d) = 0 AND dayofyear(d) > 1) OVER (PARTITION BY year(d) ORDER BY d))::INT
           AS week_of_year,
       (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DATE '2023-01-01' + range::INT AS d FROM range(1461))
