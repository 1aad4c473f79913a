"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

WORD_COUNT_LIKELIHOODS_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS lowered,
               flatten([[(ascii(sign)::BIGINT >> n) & 1 FOR n IN range(8)]
                        FOR sign IN string_split(doc_id::VARCHAR, '')]) AS id_bits,
               xor(list_reduce(id_bits, lambda c, b: xor(c >> 1, 3988292384 * (xor(c, b) & 1)),
                               4294967295), 4294967295) AS crc32
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

NEAREST_SIGN_CODES_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([(x > 0)::INT FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE embedding IS NOT NULL
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, bit_count(xor(q.code, c.code))::INT AS distance
    FROM codes q JOIN codes c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
       vec_id, distance
FROM pairs QUALIFY rank <= 10
"""

NEAREST_EMBEDDINGS_SQL = """
WITH pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
    FROM embeddings q JOIN embeddings c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
       vec_id, score
FROM pairs WHERE score IS NOT NULL QUALIFY rank <= 5
"""

CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(answers) AS loss_chars,
       sha256(answers) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn) AS lines,
           coalesce(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant'), '') AS answers
    FROM conversations GROUP BY conv_id
)
"""
