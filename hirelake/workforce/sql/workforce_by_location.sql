SELECT location_country, lower(location_city) AS location_city, is_remote, count(*) AS headcount,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_workforce
FROM silver_employees
WHERE {fold: status} = 'active'
GROUP BY 1, 2, 3
