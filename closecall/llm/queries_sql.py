"""DuckDB reference queries that independently check the corpus queries expressible in SQL."""

_LOWER_ASCII = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_ASCII} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

# Baseline for the language-model scores. DuckDB has no CRC-32, so this query needs an extra
# ``folds`` table that maps each ``doc_id`` to its ``held_out`` flag.
WORD_MODEL_SCORES_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id, held_out,
           regexp_extract_all({_LOWER_ASCII}, '[^\x20\x09-\x0D]+') || [''] AS tokens
    FROM documents LEFT JOIN folds USING (doc_id)
), tokens AS (
    SELECT row, doc_id, coalesce(held_out, false) AS held_out, unnest(tokens) AS token FROM docs
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, train_tokens
"""

FILTER_AUDIT_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), marks AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic
    FROM labels GROUP BY doc_id
), judged AS (
    SELECT part, good, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM split LEFT JOIN marks USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM (SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
          FROM letters a, letters b, letters c, letters d, letters e)
    WHERE len(list_distinct(string_split(filter_order, ''))) = 5
), outcomes AS (
    SELECT *, filter_order[step] AS letter, coalesce(list_min(list_filter(
        [1, 2, 3, 4, 5], lambda place: contains(failed, filter_order[place]))), 6) AS removed_at
    FROM (SELECT part, good, toxic, failed, count(*) AS n FROM judged GROUP BY ALL), steps
)
SELECT part, filter_order, step,
       sum(if(removed_at > step, n, 0))::BIGINT AS kept,
       sum(if(removed_at = step, n, 0))::BIGINT AS removed,
       sum(if(removed_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
       sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM outcomes GROUP BY part, filter_order, step, letter
"""
