"""DuckDB SQL reference implementations of the exact corpus jobs."""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_PHRASE_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_ngrams_sql(text_expr: str, word_pattern: str, size: int) -> str:
    """Build SQL for each word's 0-based ``place`` and the n-gram (``run``) starting there.

    Each n-gram has up to ``size`` words.
    """
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, {word_pattern}) AS words FROM documents)
    )
    """


TEXT_COUNTS_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, run) AS times
    FROM ({_word_ngrams_sql("text", _WORD_PATTERN, 3)}) WHERE len(run) = 3
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM windows, range(3) AS steps (step) WHERE times > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""


def _shingle_components_sql(size: int) -> str:
    """Build SQL for connected components at a Jaccard threshold of 0.85 on ``size``-word shingles."""
    return f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
        FROM ({_word_ngrams_sql(f"translate(text, {_ASCII_LOWER_ARGS})", _WORD_PATTERN, size)})
        WHERE len(run) = {size} OR place = 0
    ),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n + b.n - shared)
    ),
    reach (doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
    """


NEAR_DUPLICATE_COMPONENTS_SQL = _shingle_components_sql(4)

FIRST_PER_COMPONENT_SQL = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_shingle_components_sql(5)})"
)

LICENSE_FAMILY_MATCHES_SQL = f"""
WITH places AS (
    SELECT doc_id, place, CASE
        WHEN run[:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN run = ['general', 'public', 'license'] THEN 'gpl'
        WHEN run = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM ({_word_ngrams_sql(f"translate(text, {_ASCII_LOWER_ARGS})", _PHRASE_WORD_PATTERN, 3)})
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

SHARED_LINE_REPORT_SQL = rf"""
WITH lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER_ARGS}
    ) AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(keeper = doc_id, true)), ''
    )) AS kept_sha256
FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
"""

ARCHIVE_RECORDS_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
"""

WORD_OCCURRENCES_SQL = f"""
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')), {_ASCII_LOWER_ARGS}) AS word
FROM documents
"""


def build_spelling_variants_sql(occurrences_sql: str) -> str:
    """Build SQL to group spelling variants in ``word``, matched by single-character deletions."""
    return f"""
    WITH RECURSIVE words AS MATERIALIZED (
        SELECT word, count(*) AS n FROM ({occurrences_sql}) WHERE length(word) >= 7
        GROUP BY word HAVING n >= 2
    ),
    shortened AS MATERIALIZED (
        SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
        FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
    ),
    pairs AS (
        SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
        WHERE a.word < b.word
        UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    ),
    near AS (
        SELECT one AS word, count(*) AS n_near, max(n) AS best_n,
            first(other ORDER BY n DESC, other) AS best
        FROM (SELECT word AS one, other FROM pairs UNION ALL SELECT other, word FROM pairs)
        JOIN words ON words.word = other GROUP BY one
    ),
    forms AS MATERIALIZED (
        SELECT word, if(best_n >= 10 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
            if(best_n >= 10 * n, best_n, NULL) AS form_n
        FROM words LEFT JOIN near USING (word)
    ),
    chains (word, root, onward) AS (
        SELECT word, word, form FROM forms
        UNION ALL SELECT c.word, f.word, f.form FROM chains c JOIN forms f ON f.word = c.onward
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word)
    WHERE onward IS NULL
    """


SPELLING_VARIANTS_SQL = build_spelling_variants_sql(WORD_OCCURRENCES_SQL)
