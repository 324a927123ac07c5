SELECT * REPLACE ({fold: email} AS email, {iso: created_date} AS created_date),
       if(count(email) OVER (PARTITION BY {fold: email}) > 1, 'PROBABLE_DUPLICATE', '') AS dq_duplicate_flag
FROM bronze_candidates
