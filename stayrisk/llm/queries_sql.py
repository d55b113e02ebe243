"""DuckDB reference queries that compute the expected near-duplicate results by exact all-pairs comparison."""

_CONNECTED_COMPONENTS_CTE = """
    reach(id, reached) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT links.id, reach.reached FROM reach JOIN links ON links.other = reach.id
    ),
    components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    nodes AS (
        SELECT id, list_distinct([
            concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
            FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
        ]) AS shingles
        FROM worded
    ),
    postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
    links AS (
        SELECT a.id, b.id AS other
        FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
    FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE
    nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS (
        FROM nodes
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])
    ),
    links AS (
        SELECT a.id, b.id AS other
        FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id <> b.id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
           component_id, id = component_id AS kept
    FROM components
"""
