"""DuckDB reference SQL for the corpus query columns that can be computed by simple counting."""

_DOCUMENTS_SQL = r"""
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents"""

QUALITY_COUNTS = rf"""
    WITH docs AS MATERIALIZED (
        SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM ({_DOCUMENTS_SQL})),
    words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT row_no, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
        FROM words WINDOW own AS (PARTITION BY row_no ORDER BY place)),
    repeated AS (SELECT * FROM windows QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1),
    covered AS (
        SELECT row_no, count(DISTINCT place) AS n
        FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
    FROM docs LEFT JOIN covered USING (row_no)"""
