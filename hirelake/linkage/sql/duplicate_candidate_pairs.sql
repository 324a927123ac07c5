WITH named AS (
    SELECT candidate_id, email, trim(concat({fold: first_name}, ' ', {fold: last_name}), ' ') AS name
    FROM silver_candidates
    WHERE email <> '' AND name <> ''
), pairs AS (
    -- DuckDB measures edit distance in bytes, so each pair's letters are first mapped to one-byte characters.
    SELECT a.candidate_id, b.candidate_id AS match_candidate_id, a.email,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
           a.name AS first, b.name AS second, greatest(length(a.name), length(b.name)) AS n
    FROM named a
    JOIN named b ON a.email = b.email AND a.candidate_id < b.candidate_id
)
SELECT candidate_id, match_candidate_id, email, 100 * (n - d) / n AS similarity
FROM (SELECT *, levenshtein(translate(first, letters, bytes), translate(second, letters, bytes)) AS d FROM pairs)
WHERE 100 * d <= 15 * n
