"""What some queries compute, stated once more in plain DuckDB SQL. The tests compare the two."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_POSITIONS_SQL = "SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts"


def _word_windows_sql(width: int) -> str:
    """Each word's place with the `run` of words from it on, and whether that has the full width."""
    following = [f"lead(word, {shift}) OVER in_order" for shift in range(width)]
    return f"""
        SELECT doc_id, place, concat_ws(' ', {", ".join(following)}) AS run,
               {following[-1]} IS NOT NULL AS is_full
        FROM ({_WORD_POSITIONS_SQL}) WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)"""


TEXT_STATISTICS_SQL = f"""
WITH texts AS (SELECT doc_id, {_TEXT_SQL} AS body, {_WORDS_SQL.format(_TEXT_SQL)} AS words FROM documents),
repeats AS (
    SELECT doc_id, place FROM ({_word_windows_sql(8)})
    WHERE is_full QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 8)) FROM repeats),
lines AS (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           (SELECT count(*) - count(DISTINCT line) FROM lines
            WHERE lines.doc_id = texts.doc_id AND len({_WORDS_SQL.format("line")}) > 0) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM counts
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)}, '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, run AS shingle FROM ({_word_windows_sql(5)}) WHERE is_full OR place = 1
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id,
       min(target) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""
