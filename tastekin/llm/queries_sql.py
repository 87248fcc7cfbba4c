"""Unoptimised DuckDB reference implementations of the corpus queries expressible in plain SQL."""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )
"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS n, array_to_string(words[i:i + 9], ' ') AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS i FROM items)
    WHERE len(words) > 0
),
tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
passages AS (
    SELECT doc_id, place, n, array_to_string(ahead[1:n], ' ') AS passage
    FROM (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
        FROM tokens
    ), (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit
        FROM passages JOIN windows USING (n, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(n_hit, 0) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, sum(asked.x * other.x)::BIGINT AS score
    FROM components AS asked JOIN components AS other USING (dimension)
    WHERE asked.vec_id % 100 = 0 AND asked.vec_id != other.vec_id
    GROUP BY ALL
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

BACKOFF_SCORES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
grams AS (
    SELECT *, lag(w, 1) OVER reading AS v, lag(w, 2) OVER reading AS u
    FROM (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY doc_id, w) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY doc_id, v, w) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY doc_id, u, v, w) AS c3
    FROM grams
),
scores AS (
    SELECT doc_id, c1, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
        WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER reading
        ELSE pow(0.4, least(place, 3) - 1) * greatest(c1, 0.5::DOUBLE) / greatest(c0, 1)
    END AS score
    FROM elsewhere
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unseen,
    coalesce(fsum(log10(score)), 0) AS log_score, pow(10, -favg(log10(score))) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
"""
