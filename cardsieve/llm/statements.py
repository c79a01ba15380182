"""DuckDB reference SQL for some of the `queries`, implemented independently of the library code."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BM25_SEARCH_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words, count(*) OVER () AS n FROM documents),
sized AS (SELECT *, len(words) / avg(len(words)) OVER () AS relative_length FROM docs),
postings AS (
    SELECT doc_id, word, n, relative_length, count(*) AS tf
    FROM (SELECT *, unnest(words) AS word FROM sized) GROUP BY ALL),
gains AS (
    SELECT doc_id, word, count(*) OVER (PARTITION BY word) AS df,
        ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * relative_length)) AS gain
    FROM postings),
scores AS (
    SELECT asked.doc_id AS query_id, gains.doc_id, sum(gain::DECIMAL(30, 12))::DOUBLE AS score
    FROM postings asked JOIN gains USING (word) WHERE asked.doc_id % 20 = 0 GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10"""

# All columns of `lm_scores` except the interpolated model's score.
UNIGRAM_SCORES_SQL = f"""
WITH folds AS (
    SELECT *, xor(4294967295, list_reduce(
        list_prepend(4294967295, flatten(list_transform(
            string_split(doc_id::VARCHAR, ''), lambda digit: [ascii(digit), 0, 0, 0, 0, 0, 0, 0]::BIGINT[]))),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384))) % 7 = 2 AS held_out
    FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM docs),
windows AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM places),
judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 3], ' '))) AS members
    FROM docs),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, len(members) AS n_shingles, min(other) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY 1, 2"""

DECONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark WHERE len(words) > 0),
windows AS (
    SELECT item_id, unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS run
    FROM items),
runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS place,
        unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM runs JOIN windows USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""
