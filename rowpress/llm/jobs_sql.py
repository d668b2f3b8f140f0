"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

_WORDS = r"""
    SELECT doc_id, source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents"""

SHINGLE_COMPONENTS = f"""
    WITH RECURSIVE split AS ({_WORDS}),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS start FROM split WHERE len(words) > 0)
    ),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ),
    links AS (
        SELECT common.doc_id, other
        FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.size + b.size - shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM split
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, size AS n_shingles,
        (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
    FROM sizes"""
