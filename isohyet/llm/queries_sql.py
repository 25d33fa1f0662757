"""The results of two corpus queries stated by brute force, for DuckDB. The tests compare the queries with them."""

from string import ascii_lowercase, ascii_uppercase

# The least id that each id reaches over ``links``, which lists both directions.
_COMPONENTS = """
    reach(id, reached) AS (
        SELECT a, a FROM links
        UNION
        SELECT b, reached FROM reach JOIN links ON a = id WHERE reached < b
    ),
    components AS (SELECT id, min(reached) AS least_id FROM reach GROUP BY id)"""

EMBEDDING_NEAR_DUPLICATES = f"""
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
          AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS (
        SELECT one.vec_id AS a, other.vec_id AS b
        FROM usable AS one JOIN usable AS other ON one.label = other.label AND one.vec_id != other.vec_id
        WHERE CASE WHEN len(one.v) = len(other.v) THEN list_cosine_similarity(one.v, other.v) >= 0.98 END
    ),
    {_COMPONENTS}
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
           coalesce(least_id, vec_id) AS component_id, vec_id = component_id AS kept
    FROM embeddings LEFT JOIN components ON id = vec_id"""

TEXT_NEAR_DUPLICATES = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
        ) AS w
        FROM documents
    ),
    sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(w) - 4, least(len(w), 1))), lambda i: array_to_string(w[i + 1:i + 5], ' ')
        )) AS shingles
        FROM words
    ),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT one.doc_id AS a, other.doc_id AS b
        FROM members AS one JOIN members AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
        GROUP BY a, b, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
    ),
    {_COMPONENTS}
    SELECT doc_id, len(shingles) AS n_shingles,
           coalesce(least_id, doc_id) AS component_id, doc_id = component_id AS kept
    FROM sets LEFT JOIN components ON id = doc_id"""
