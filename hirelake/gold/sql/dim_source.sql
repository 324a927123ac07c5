SELECT row_number() OVER (ORDER BY lower(source_name)) AS source_key, source_name, maps_to AS source_category
FROM (SELECT DISTINCT maps_to AS source_name FROM name_aliases WHERE kind = 'source')
LEFT JOIN name_aliases ON kind = 'category' AND spelling = lower(source_name)
