-- A line whose key has 20 code points and is in 3 documents stays only in the one with the largest id.
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS MATERIALIZED (
    SELECT
        *,
        translate(
            trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM (SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
), common AS (
    SELECT key, max(doc_id) AS holder
    FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 20)
    GROUP BY key
    HAVING count(*) >= 3
), judged AS (
    SELECT *, holder IS NOT NULL AND doc_id IS DISTINCT FROM holder AS dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
