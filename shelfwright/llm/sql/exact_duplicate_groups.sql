-- Documents whose texts are equal without ASCII white space. The longest stays, then the smallest id.
SELECT
    doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY original_length DESC, doc_id NULLS LAST) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS original_length,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
