"""Reference DuckDB SQL for the corpus queries that can be fully expressed in it.

Each statement computes its result directly, without sketches or fingerprints, over views named
`documents` and `benchmark`.
"""

from ingestlens.llm.quality_rules import STOP_WORDS

BOILERPLATE_FREE_TEXTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, string_split(text, chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT doc, source, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM docs)
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT [source]) >= 5 AS removed FROM lines GROUP BY bare
), cleaned AS (
    SELECT doc,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
        count(*) FILTER (removed) AS n_removed,
        string_agg(place::VARCHAR, ',' ORDER BY place) FILTER (removed) AS removed_lines
    FROM lines JOIN spread USING (bare) GROUP BY doc
)
SELECT doc_id, text, coalesce(len(parts), 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
    coalesce(removed_lines, '') AS removed_lines
FROM docs LEFT JOIN cleaned USING (doc)
"""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width, array_to_string(words[place + 1:place + width], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS place FROM items WHERE width > 0)
), outlooks AS (
    SELECT doc, place, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
), doc_windows AS (
    SELECT doc, place, width, array_to_string(ahead[1:width], ' ') AS passage
    FROM outlooks JOIN (SELECT DISTINCT width FROM item_windows) ON len(ahead) >= width
), hits AS (
    SELECT doc, len(list_distinct(flatten(list(range(place, place + width))))) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM doc_windows JOIN item_windows USING (width, passage) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

_STOP_WORDS_SQL = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

QUALITY_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), outlooks AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
), twins AS (
    SELECT *, count(*) OVER (PARTITION BY doc, ahead) > 1 AS has_twin FROM outlooks
), covered AS (
    SELECT *, bool_or(has_twin) OVER (PARTITION BY doc ORDER BY place ROWS 4 PRECEDING) AS repeated
    FROM twins
), counted AS (
    SELECT doc, count(*) FILTER (repeated) AS repeats,
        count(*) FILTER (word = ahead[2]) AS stutters,
        count(*) FILTER (word IN ({_STOP_WORDS_SQL})) AS stop_words
    FROM covered GROUP BY doc
), judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
        coalesce(repeats, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 10 THEN 'too_short' END,
            CASE WHEN 5 * n_repeat_words > n_words THEN 'repeated_passages' END,
            CASE WHEN n_words >= 30 AND word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
                THEN 'word_length' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
            CASE WHEN 2 * len(regexp_extract_all(body, '\p{{Lu}}')) > word_chars
                THEN 'capitals' END,
            CASE WHEN n_words >= 80 AND 100 * stop_words < 3 * n_words THEN 'few_stop_words' END,
            CASE WHEN 2 * stutters > n_words THEN 'stutter' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
            CASE WHEN n_words >= 30 AND n_words < 2 * len(lines) THEN 'short_lines' END
        ) AS broken_rules
    FROM docs LEFT JOIN counted USING (doc)
)
SELECT * EXCLUDE (broken_rules), broken_rules = '' AS kept, broken_rules FROM judged
"""
