SELECT column_name, {fold: cell} AS value, 'UNMAPPED_' || upper(c.kind) AS flag, count(*) AS row_count
FROM (SELECT 'from_stage' AS column_name, 'stage' AS kind, from_stage AS cell FROM bronze_stage_events
      UNION ALL SELECT 'to_stage', 'stage', to_stage FROM bronze_stage_events
      UNION ALL SELECT 'source', 'source', source FROM bronze_applications) c
ANTI JOIN name_aliases a ON a.kind = c.kind AND spelling = {fold: cell}
WHERE cell IS NOT NULL
GROUP BY ALL
