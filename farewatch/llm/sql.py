"""Brute-force DuckDB reference implementations of the exact corpus queries, intended for small tables."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
)"""

_IS_FINITE_PREDICATE = (
    "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
)

_COMPONENTS_CTE = """
reach(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, min(other) AS root FROM reach GROUP BY id),
degrees AS (SELECT a AS id, count(*) AS n FROM links GROUP BY a)"""

NEAREST_VECTORS = f"""
WITH steps AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings WHERE {_IS_FINITE_PREDICATE}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM steps q JOIN steps c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE {_IS_FINITE_PREDICATE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.98
),{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN (components JOIN degrees USING (id)) ON id = vec_id
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3]) FOR i IN generate_series(1, greatest(len(w) - 3, 1))]
    ) AS shingle
    FROM words
    WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    WHERE x.doc_id <> y.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id, coalesce(n, 0) AS n_links,
    component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN (components JOIN degrees USING (id)) ON id = doc_id
"""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
),
windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER own AS last,
        [content, lead(content) OVER own, lead(content, 2) OVER own] AS contents
    FROM filled
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last IS NOT NULL
),
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(first, last))::INT AS number FROM later),
runs AS (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM removed),
spans AS (SELECT doc_id, min(number) AS start, max(number) + 1 AS stop FROM runs GROUP BY doc_id, run),
cuts AS (
    SELECT doc_id, sum(stop - start)::BIGINT AS n, list({'start': start, 'stop': stop} ORDER BY start) AS spans
    FROM spans
    GROUP BY doc_id
),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN d.text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(len(string_split(d.text, chr(10))), 0) AS n_lines, coalesce(n, 0) AS n_removed,
    coalesce(spans, []) AS removed_spans
FROM documents d LEFT JOIN kept USING (doc_id) LEFT JOIN cuts USING (doc_id)
"""

# DuckDB has no crc32, so the tests register it. A space is the end-of-text token because no word can equal it.
UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append(w, ' ')) AS token FROM words),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

_TERMS_EXPR = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
)"""

BENCHMARK_MATCHES = f"""
WITH held AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS_EXPR}) AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM held GROUP BY doc_id),
norms AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM held
    GROUP BY term
),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS_EXPR}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN held USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""

# DuckDB has no crc32, so the caller must register that function.
RESAMPLED_DOCUMENTS = f"""
WITH own AS (SELECT doc_id, unnest({_TERMS_EXPR}) AS term FROM documents),
wanted AS (SELECT unnest({_TERMS_EXPR}) AS term FROM benchmark),
terms AS (
    SELECT term, crc32(term) % 10000 AS bucket, sum(s) AS s, sum(t) AS t
    FROM (SELECT term, 1 AS s, 0 AS t FROM own UNION ALL SELECT term, 0, 1 FROM wanted)
    GROUP BY term
),
buckets AS (SELECT bucket, sum(s)::DOUBLE AS s, sum(t)::DOUBLE AS t FROM terms GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM buckets
),
weighted AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain::BIGINT), 0)::BIGINT AS weight,
        ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN (own JOIN terms USING (term) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
placed AS (
    SELECT *, weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score,
        row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place,
        count(*) FILTER (n_features >= 20) OVER () // 10 AS n_drawn
    FROM weighted
)
SELECT doc_id, n_features, weight, score, CASE WHEN n_features >= 20 AND place <= n_drawn THEN place END AS rank
FROM placed
"""
