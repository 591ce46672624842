"""Brute-force DuckDB reference queries for the jobs that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS text FROM documents)
WINDOW copies AS (PARTITION BY text)
"""

SUBSTRING_DEDUP_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (
    SELECT doc_id, start, bytes[start + 1 : start + 100] AS content
    FROM (SELECT *, unnest(range(octet_length(bytes) - 99)) AS start FROM texts)),
later AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1),
gaps AS (
    SELECT doc_id, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start, start
    FROM later QUALIFY gap_start IS NULL OR gap_start < start),
between_spans AS (
    SELECT doc_id, count(*) AS n_spans,
           string_agg(hex(bytes[coalesce(gap_start, 0) + 1 : start]), '' ORDER BY start) AS kept
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id),
remains AS (
    SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_spans, 0) AS n_spans,
           unhex(coalesce(kept, '')) || bytes[coalesce(last_end, 0) + 1 :] AS kept
    FROM texts
    LEFT JOIN between_spans USING (doc_id)
    LEFT JOIN (SELECT doc_id, max(start) + 100 AS last_end FROM later GROUP BY 1) USING (doc_id))
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
       sha256(kept) AS kept_sha256
FROM remains
"""

NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start + 1 : start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(greatest(len(words) - 3, 1))) AS start FROM split)
    WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id,
       doc_id = min(member) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 10) AS size, words[start + 1 : start + 10] AS phrase
    FROM (SELECT *, unnest(range(greatest(len(words) - 9, 1))) AS start FROM items)
    WHERE len(words) > 0),
windows AS (
    SELECT doc_id, start, size, words[start + 1 : start + size] AS phrase
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS start
          FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM phrases)) AS size FROM split))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item_id::VARCHAR) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM windows JOIN phrases USING (size, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(doc_id < keeper, false) AS goes FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens, len(tokens) AS n,
           [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(tokens[: cuts[1]], ''), '') AS prefix,
           coalesce(array_to_string(tokens[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(tokens[cuts[2] + 1 :], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

# One iteration of Lloyd's algorithm, comparing each subvector with every entry in its codebook.
_LLOYD_ITERATION_SQL = """
assigned{0} AS MATERIALIZED (
    SELECT vec_id, label, part, piece, entry,
           list_sum([(piece[i] - centre[i]) * (piece[i] - centre[i])
                     FOR i IN range(1, len(piece) + 1)]) AS distance
    FROM parts JOIN book{0} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1),
book{1} AS MATERIALIZED (
    SELECT part, entry, coalesce(mean, centre) AS centre FROM book{0}
    LEFT JOIN (
        SELECT part, entry, list(component ORDER BY place) AS mean
        FROM (SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS component
              FROM (SELECT *, unnest(piece) AS x, generate_subscripts(piece, 1) AS place
                    FROM assigned{0})
              GROUP BY ALL)
        GROUP BY ALL) USING (part, entry))"""

EMBEDDING_CODES_SQL = f"""
WITH scaled AS (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
parts AS MATERIALIZED (
    SELECT *, vector[part * len(vector) // 4 + 1 : (part + 1) * len(vector) // 4] AS piece
    FROM (SELECT *, unnest(range(4)) AS part FROM scaled)),
book0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, piece AS centre
    FROM parts QUALIFY entry < 256),
{",".join(_LLOYD_ITERATION_SQL.format(iteration, iteration + 1) for iteration in range(5))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM book4) AS codebooks_sha256
FROM assigned4 GROUP BY vec_id, label
"""
