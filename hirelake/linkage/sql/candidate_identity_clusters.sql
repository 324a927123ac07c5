WITH RECURSIVE contacts AS (
    SELECT candidate_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           unnest(['email ' || nullif(email, ''),
                   if(length(digits) >= 8, 'phone ' || digits, NULL),
                   'profile ' || nullif({fold: linkedin_url}, '')]) AS contact
    FROM silver_candidates
), links AS (
    SELECT DISTINCT a.candidate_id AS one, b.candidate_id AS other FROM contacts a JOIN contacts b USING (contact)
), reached (candidate_id, member) AS (
    SELECT candidate_id, candidate_id FROM silver_candidates
    UNION
    SELECT candidate_id, other FROM reached JOIN links ON one = member
)
SELECT candidate_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY candidate_id
