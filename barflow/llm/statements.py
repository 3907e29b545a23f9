"""Reference DuckDB SQL for the results of the jobs in ``queries``, where expressible in SQL.

The statements use brute force instead of sketches and indexes. Tests validate job output against
them; the jobs themselves never run them.
"""

from barflow.llm.text import WORD_PATTERN
from barflow.llm.url_filter import COMMON_PATTERNS

QUALITY_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

TEXTS_WITHOUT_REPEATED_RUNS_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, list(number) OVER three AS numbers,
        list(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) OVER three AS contents
    FROM lines WHERE regexp_matches(line, '{WORD_PATTERN}')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[n] AS last_line
    FROM ahead, range(1, 4) AS lengths(n)
    WHERE n <= len(contents)
    QUALIFY row_number() OVER (PARTITION BY contents[:n] ORDER BY doc_id, first_line) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS goes
    FROM later_runs
), rebuilt AS (
    SELECT doc_id, count(goes) AS n,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number, len(words) AS n
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM numbered QUALIFY number <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

_PATTERN_ROWS = ", ".join(
    f"('{r.name}', '{r.regex}', '{r.verdict}')" for r in COMMON_PATTERNS
)

PAGE_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id, part.path, part.query,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (
        SELECT page_id, regexp_extract(
            coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']
        ) AS part
        FROM pages
    )
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns(pattern, regex, verdict) AS (
    VALUES {_PATTERN_ROWS}
), by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM parsed JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_pattern AS (
    SELECT page_id, pattern, verdict
    FROM parsed ANTI JOIN by_site USING (page_id)
    JOIN patterns ON regexp_matches(host || path || query, regex)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY length(pattern) DESC, verdict DESC, pattern
    ) = 1
)
SELECT page_id, host, path, rule,
    coalesce(by_site.verdict, by_pattern.verdict, 'allow') AS verdict, pattern
FROM parsed LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""
