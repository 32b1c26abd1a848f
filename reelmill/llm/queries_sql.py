"""Reference DuckDB SQL, used by the tests to verify reports that have a unique correct result."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_LINES = """
    lines AS (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))"""

_PLACED_WORDS = f"""
    split AS (SELECT doc_id, text, {_WORDS} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
        FROM split)"""

LINE_FREQUENCY_QUALITY = rf"""
    WITH {_LINES}, {_PLACED_WORDS},
    phrases AS (
        SELECT doc_id, position,
               word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS p
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY position)),
    repeated AS (
        FROM phrases WHERE p IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, p) > 1),
    repeats AS (
        SELECT doc_id, count(DISTINCT position + step) AS n FROM repeated, range(3) AS t(step)
        GROUP BY ALL),
    keyed AS (SELECT *, lower(regexp_replace(line, '\PL+', '', 'g')) AS key FROM lines),
    judged AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, key) AS holders,
               key != '' AND holders > greatest(
                   4, least(20, 0.1 * count(DISTINCT doc_id) OVER (PARTITION BY source))) AS gone
        FROM keyed),
    by_lines AS (
        SELECT doc_id, count(*) FILTER (gone) AS n_frequent_lines,
               count(*) FILTER (filled) - count(DISTINCT line) FILTER (filled) AS n_dup_lines,
               bool_or(gone) AND sum(if(gone, 0, length(key)))
                   < greatest(100, 0.3::DOUBLE * sum(length(key))) AS depleted
        FROM (SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS filled FROM judged)
        GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           NOT base_failed AND NOT depleted AS kept, depleted, n_frequent_lines
    FROM split JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE {_PLACED_WORDS},
    runs AS (
        SELECT doc_id, position, string_agg({_ascii_lower("word")}, ' ') OVER w AS shingle,
               count(*) OVER w AS width
        FROM placed
        WINDOW w AS (
            PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
    shingles AS (SELECT DISTINCT doc_id, shingle FROM runs WHERE width = 5 OR position = 1),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS root FROM documents
        UNION SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other)
    SELECT doc_id,
           (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
           min(root) AS component_id,
           (SELECT count(*) FROM links WHERE doc_id = reached.doc_id) AS n_links
    FROM reached GROUP BY doc_id"""

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (VALUES
        ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS u
        FROM pages),
    parsed AS (SELECT page_id, {_ascii_lower("u.h")} AS host, u.p AS path FROM parts)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed p LEFT JOIN rules r
        ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

EXACT_DUPLICATE_GROUPS = r"""
    WITH keyed AS (
        SELECT doc_id, length(coalesce(text, '')) AS size,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
        FROM documents)
    SELECT doc_id, first(doc_id) OVER (PARTITION BY key ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY key) AS group_size, doc_id = keep_id AS kept,
           sha256(key) AS text_sha256
    FROM keyed"""

COMMON_LINE_REMOVAL = rf"""
    WITH {_LINES},
    trimmed AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core
        FROM lines),
    judged AS (
        SELECT *, core != ''
               AND count(DISTINCT doc_id) OVER (PARTITION BY {_ascii_lower("core")}) >= 10 AS gone
        FROM trimmed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM judged GROUP BY ALL"""

REPEATED_PASSAGE_REMOVAL = f"""
    WITH {_PLACED_WORDS},
    windows AS (
        SELECT *, string_agg(word, ' ') OVER w AS run, count(*) OVER w AS width FROM placed
        WINDOW w AS (
            PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    seen AS (
        SELECT *, width = 50 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS again
        FROM windows),
    judged AS (
        SELECT doc_id, position, word,
               bool_or(again) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS gone
        FROM seen)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY ALL"""
