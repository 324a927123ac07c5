"""Reference DuckDB SQL for the exact corpus queries, written for clarity rather than scale."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Label each node with the lowest reachable id. Expects tables ``nodes`` (id) and ``links`` (one, other).
_CONNECTED_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT id, links.other FROM reached JOIN links ON links.one = reached.other
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""

JACCARD_CLUSTERS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
        AS shingle
    FROM split WHERE len(words) > 0
), nodes AS (
    SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id
), links AS (
    SELECT one, other
    FROM (SELECT a.id AS one, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL)
    JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), {_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM nodes JOIN components USING (id)
"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.93
), {_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^.,;:!?\x0A-\x0D]+')) AS piece
          FROM documents)
), words AS MATERIALIZED (
    SELECT lang, number, unnest(listed) AS word, unnest(range(len(listed))) AS place
    FROM (SELECT lang, number, regexp_extract_all(piece, '[^\x20\x09]+') AS listed FROM pieces)
), phrases AS (
    SELECT lang, word, word || ' ' || lead(word) OVER piece AS two, lead(word, 2) OVER piece AS third,
           lead(word, 3) OVER piece AS fourth
    FROM words WINDOW piece AS (PARTITION BY number ORDER BY place)
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([word, two, two || ' ' || third, two || ' ' || third || ' ' || fourth]) AS phrase
          FROM phrases)
    WHERE phrase IS NOT NULL
    GROUP BY ALL HAVING f >= 30
), parts AS MATERIALIZED (
    SELECT lang, phrase, f, i, j, len(listed) AS size, array_to_string(listed[i : j], ' ') AS part
    FROM (SELECT *, string_split(phrase, ' ') AS listed FROM counts), range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i <= j AND j <= size AND j - i + 1 < size
), scored AS (
    SELECT lang, phrase, head.f AS a,
           (SELECT f FROM counts c WHERE c.lang = head.lang AND c.phrase = head.part) AS l,
           (SELECT f FROM counts c WHERE c.lang = rest.lang AND c.phrase = rest.part) AS r, head.j AS cut
    FROM parts head JOIN parts rest USING (lang, phrase)
    WHERE head.i = 1 AND rest.i = head.j + 1 AND rest.j = rest.size
      AND NOT EXISTS (FROM parts o WHERE o.lang = head.lang AND o.part = head.phrase AND 100 * o.f >= 80 * head.f)
), weakest AS (
    SELECT *, (2000000::HUGEINT * a // (l + r))::BIGINT AS score FROM scored
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM words GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
