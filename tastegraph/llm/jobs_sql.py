"""DuckDB reference queries for the fully specified columns of some :mod:`tastegraph.llm.jobs`. Ids must be unique."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
        sha256(folded) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
    WINDOW same AS (PARTITION BY folded)"""

SOURCE_SIZES = f"""
    SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
    FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)"""

UNIGRAM_SCORES = f"""
    WITH RECURSIVE bits(doc_id, place, crc) AS (
        SELECT doc_id, 0, CAST(4294967295 AS BIGINT) FROM documents
        UNION ALL
        SELECT doc_id, place + 1,
            xor(crc >> 1, 3988292384 * (xor(crc, ascii(CAST(doc_id AS TEXT)[place // 8 + 1]) >> place % 8) & 1))
        FROM bits WHERE place < 8 * len(CAST(doc_id AS TEXT))),
    folds AS (SELECT doc_id, xor(max_by(crc, place), 4294967295) % 5 = 1 AS held_out FROM bits GROUP BY doc_id),
    tokens AS (SELECT doc_id, held_out, unnest({_WORDS} || ['']) AS token FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        fsum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

SOURCE_DIVERGENCES = rf"""
    WITH docs AS (
        SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
            regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents),
    uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
    vocabulary AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
    overall AS (
        SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM vocabulary),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    counts AS (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL),
    shares AS (
        SELECT lang, source, term, q, coalesce(n, 0) AS c,
            1 + 1000000000 * (c + 1) // sum(c + 1) OVER (PARTITION BY lang, source) AS p
        FROM sources JOIN overall USING (lang) LEFT JOIN counts USING (lang, source, term)),
    sums AS (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
    pairs AS (
        SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE item <> a.source),
    parts AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
        FROM pairs LEFT JOIN sums USING (lang, source, item)
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE c > 0 AND p > q)
    SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
        CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
    FROM parts QUALIFY part = 'pair' OR rank <= 200"""


def _assignment_cte(iteration: int) -> str:
    return f"""
    assigned{iteration} AS MATERIALIZED (
        SELECT vec_id, cluster, CAST(sum((v.x - c.x) * (v.x - c.x)) AS BIGINT) AS distance
        FROM components v JOIN centroids{iteration} c USING (axis) GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _centroid_update_cte(iteration: int) -> str:
    return f"""
    centroids{iteration + 1} AS MATERIALIZED (
        SELECT cluster, axis, coalesce((total - (total % n + n) % n) // n, x) AS x
        FROM centroids{iteration} LEFT JOIN (
            SELECT cluster, axis, sum(x) AS total, count(*) AS n
            FROM assigned{iteration} JOIN components USING (vec_id) GROUP BY ALL) USING (cluster, axis))"""


EMBEDDING_CLUSTERS = f"""
    WITH kept AS (
        SELECT * FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    components AS MATERIALIZED (
        SELECT vec_id, unnest(range(64)) AS axis, CAST(floor(256 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS x
        FROM kept),
    seeds AS (
        SELECT vec_id, CAST(row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS INT) AS cluster
        FROM kept QUALIFY cluster < 40),
    centroids0 AS MATERIALIZED (SELECT cluster, axis, x FROM seeds JOIN components USING (vec_id)),
    {", ".join(f"{_assignment_cte(iteration)}, {_centroid_update_cte(iteration)}" for iteration in range(5))}, {_assignment_cte(5)},
    digests AS (SELECT cluster, sha256(string_agg(x, ',' ORDER BY axis)) AS digest FROM centroids5 GROUP BY cluster)
    SELECT vec_id, cluster, distance, CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
        CAST(sum(distance) OVER () AS BIGINT) AS inertia, digest AS centroid_sha256
    FROM assigned5 JOIN digests USING (cluster)"""

WORDS_OUTSIDE_REPEATS = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS n FROM docs),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS ending
        FROM words),
    repeats AS (
        SELECT *, place >= 19 AND row_number() OVER (PARTITION BY ending ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows),
    judged AS (
        SELECT doc_id, place, word,
            bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place DESC ROWS 19 PRECEDING) AS goes
        FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
