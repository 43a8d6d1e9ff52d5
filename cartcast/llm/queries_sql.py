"""DuckDB reference queries for the corpus reports, written for clarity rather than performance."""

QUALITY_LEDGER = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), phrases AS (
    SELECT row, unnest(range(1, len(words) - 1)) AS start,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                   FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeats AS (
    SELECT row, count(DISTINCT start + step) AS n
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1), range(3) steps(step)
    GROUP BY row
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           [n_words < 50,
            100 * n_repeat_words > 50 * n_words,
            100 * n_symbols > 10 * n_words,
            100 * n_dup_lines > 60 * len(lines),
            word_chars < 3 * n_words OR word_chars > 12 * n_words,
            100 * len([w FOR w IN words IF NOT regexp_matches(w, '\p{L}')]) > 20 * n_words,
            100 * len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) > 90 * len(lines),
            100 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) > 30 * len(lines),
            100 * len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) > word_chars
           ] AS fails
    FROM split LEFT JOIN repeats USING (row)
)
SELECT * EXCLUDE (fails), fails[1] OR fails[2] AS base_failed, NOT list_bool_or(fails) AS kept,
       list_sum([fails[bit + 1]::INT << bit FOR bit IN range(9)])::BIGINT AS failure_bits,
       2 AS policy_version
FROM measured"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row, is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item::VARCHAR)) AS items
    FROM (SELECT d.row, i.id AS item, unnest(range(d.start, d.start + d.width)) AS word
          FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item)
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(list_count(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row) WHERE NOT is_item"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, unnest([array_to_string(words[i + 1 : i + 5], ' ')
                                          FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
          FROM texts WHERE len(words) > 0)
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last, NULL) AS refers_to
FROM (SELECT *, strlen(payload) >= 1000 AND page_id < last AS is_revisit
      FROM (SELECT page_id, coalesce(html, '') AS payload,
                   max(page_id) OVER (PARTITION BY payload) AS last
            FROM pages))"""
