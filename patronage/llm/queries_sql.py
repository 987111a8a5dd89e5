"""Reference implementations of the corpus queries in DuckDB SQL, used by the tests."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _word_windows_sql(width: int) -> str:
    starts = f"range(1, len(words) - {width} + 2)"
    return f"[array_to_string(words[i:i + {width - 1}], ' ') FOR i IN {starts}]"


QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest({_word_windows_sql(8)}) AS phrase
    FROM parts),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) AS s(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len([l FOR l IN lines IF NOT regexp_matches(l, '[.!?"'')»”。！？][ \t\r]*$')])
               AS unfinished,
           len(list_distinct(words)) AS different,
           len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) AS letterless,
           len(regexp_extract_all(whole, '\p{{Lu}}\p{{Lu}}+')) AS capitals
    FROM parts LEFT JOIN repeated USING (doc_id)),
judged AS (
    SELECT *, if(n_words < 20, 1, 0)
              + if(100 * n_repeat_words > 30 * n_words, 2, 0)
              + if(100 * n_dup_lines > 40 * n_lines, 4, 0)
              + if(100 * n_symbols > 10 * n_words, 8, 0)
              + if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 16, 0)
              + if(100 * letterless > 30 * n_words, 32, 0)
              + if(100 * capitals > 50 * n_words, 64, 0)
              + if(different * different < 4 * n_words, 128, 0)
              + if(100 * unfinished > 80 * n_lines, 256, 0) AS bits
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       bits % 4 > 0 AS base_failed, bits % 256 = 0 AS kept, bits::BIGINT AS failure_bits,
       2 AS policy_version
FROM judged"""


def _linked_documents_sql(width: int, percent: int) -> str:
    return f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
split AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM lowered),
sets AS MATERIALIZED (
    SELECT doc_id,
           if(len(words) BETWEEN 1 AND {width}, [array_to_string(words, ' ')],
              list_distinct({_word_windows_sql(width)})) AS shingles
    FROM split),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM held AS a JOIN held AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= {percent} * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT links.doc_id, reached_id FROM links JOIN reached ON reached.doc_id = links.other_id),
linked AS (
    SELECT doc_id, len(shingles) AS n_shingles,
           (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets)"""


JACCARD_COMPONENTS = (
    f"{_linked_documents_sql(4, 85)} SELECT * EXCLUDE (n_links) FROM linked"
)

JACCARD_LINK_COUNTS = f"{_linked_documents_sql(5, 80)} SELECT * FROM linked"

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest({_word_windows_sql(50)}) AS phrase
    FROM split),
covered AS (
    SELECT DISTINCT doc_id, start + step AS place
    FROM (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id),
         range(50) AS s(step)),
marked AS (
    SELECT doc_id, place, word, covered.place IS NOT NULL AS removed,
           lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removed
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    LEFT JOIN covered USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256,
       count(*) FILTER (removed AND NOT follows_removed) AS n_repeats
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id"""
