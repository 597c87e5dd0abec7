"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_NORMALISED_SQL = """
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM ({_NORMALISED_SQL})
    WINDOW copies AS (PARTITION BY text)"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_NORMALISED_SQL})),
    placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
            lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 4, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.size + b.size - common)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach JOIN sizes USING (doc_id)
    GROUP BY doc_id, size"""
