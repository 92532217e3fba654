WITH texts AS (
    SELECT doc_id,
           -- CRC-32 of the id's digits, bit by bit.
           xor(4294967295, list_reduce(
               flatten([
                   [(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)]
                   FOR digit IN string_split(doc_id::VARCHAR, '')
               ]),
               lambda crc, input: xor(crc >> 1, xor(crc & 1, input) * 3988292384),
               4294967295
           )) % 7 = 2 AS held_out,
           -- No word has a space, so a space can stand for the end of a text and for its start.
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) || [' '] AS tokens
    FROM documents
),
uses AS (
    SELECT doc_id, held_out, unnest([' '] || tokens[:-2]) AS context, unnest(tokens) AS token
    FROM texts
),
grams AS (
    SELECT 2 - grouping(context) AS n, context, token, count(*) AS c
    FROM uses
    WHERE NOT held_out
    GROUP BY GROUPING SETS ((token), (context, token))
),
frequencies AS (
    SELECT n, histogram(c) AS n_of FROM grams GROUP BY n
),
good_turing AS (
    SELECT n, context, token, c,
           6 * coalesce(n_of[6], 0) / n_of[1] AS reliable_share,
           (c - (c + 1) * coalesce(n_of[c + 1], 0) / n_of[c]) / (1 - reliable_share) AS given_up
    FROM grams JOIN frequencies USING (n)
),
discounted AS (
    SELECT n, context, token, c,
           c - CASE
               WHEN c > 5 THEN 0.01
               WHEN reliable_share < 1 AND given_up > 0 AND given_up < c
                   THEN greatest(given_up, 0.01)
               ELSE 0.5
           END AS kept
    FROM good_turing
),
totals AS (
    SELECT sum(c)::BIGINT AS train_tokens, count(*) AS vocabulary, 1 - sum(kept) / sum(c) AS unknown
    FROM discounted
    WHERE n = 1
),
words AS (
    SELECT token, c, kept / train_tokens AS p FROM discounted, totals WHERE n = 1
),
pairs AS (
    SELECT context, discounted.token, kept / words.c AS p
    FROM discounted JOIN words ON words.token = context
),
backoffs AS (
    SELECT context, (1 - sum(pairs.p)) / (1 - sum(words.p)) AS weight
    FROM pairs JOIN words USING (token)
    GROUP BY context
)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(words.c) AS n_known,
       train_tokens,
       sum(log10((coalesce(words.c, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score,
       sum(log10(coalesce(pairs.p, coalesce(weight, 1) * coalesce(words.p, unknown)))) AS score
FROM uses
LEFT JOIN words USING (token)
LEFT JOIN pairs USING (context, token)
LEFT JOIN backoffs USING (context), totals
GROUP BY doc_id, held_out, train_tokens
