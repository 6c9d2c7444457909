WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        -- CRC-32 of the id's digits, one bit at a time, with the reversed polynomial 0xEDB88320.
        SELECT *, xor(4294967295, list_reduce(
            [4294967295] || [(ascii((doc_id::VARCHAR)[n // 8 + 1]) >> (n % 8)) & 1
                FOR n IN range(8 * length(doc_id::VARCHAR))],
            lambda crc, incoming: xor(crc >> 1, xor(crc & 1, incoming) * 3988292384))) % 7 = 2 AS held_out
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
