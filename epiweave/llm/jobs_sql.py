"""DuckDB SQL reference queries for the corpus jobs that have an exact expected result."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_WORDS.format(text="text")} AS w FROM documents),
words AS (SELECT row, doc_id, len(w) AS n, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM split),
windows AS (
    SELECT *, CASE WHEN place + 12 <= n THEN md5_number(string_agg(word, ' ') OVER ahead) END AS passage FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS is_repeat
    FROM windows),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged),
kept AS (
    SELECT row, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM marked WHERE NOT is_removed GROUP BY row)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_WORDS.format(text="lower(text)")} AS w FROM documents),
words AS (SELECT row, len(w) AS n, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM split),
shingles AS (
    SELECT DISTINCT row, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= n),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row, b.row AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row <> b.row
    GROUP BY a.row, b.row, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached(row, doc_id) AS (
    SELECT row, doc_id FROM split UNION SELECT other, doc_id FROM reached JOIN links USING (row))
SELECT doc_id,
    (SELECT min(doc_id) FROM reached WHERE reached.row = split.row) AS class_id,
    (SELECT count(*) FROM links WHERE links.row = split.row) AS n_links
FROM split
"""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
located AS (
    SELECT row_number() OVER () AS row, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(domain || prefix) DESC, length(domain) DESC) = 1
"""

# Each match is captured with all the text since the previous match, so its offset is a running sum of lengths.
DOCUMENT_SECRETS = r"""
WITH rules(place, kind, pattern, secret_group, shortest) AS (VALUES
    (1, 'assign', '(?:password|passwd|secret|token|api_?key)["\x27]? *[:=] *["\x27]?([a-z0-9+/_.=-]+)', 2, 6),
    (2, 'access', 'AKIA[A-Z0-9]+', 1, 20),
    (3, 'hex', '[0-9a-f]+', 1, 24)),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents),
searched AS (
    SELECT *, '(?s).*?(' || pattern || ')' AS search, CASE kind WHEN 'assign'
        THEN translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE text END AS subject
    FROM numbered, rules),
listed AS (
    SELECT row, place, kind, shortest, regexp_extract_all(subject, search) AS steps,
        regexp_extract_all(subject, search, 1) AS matches, regexp_extract_all(subject, search, secret_group) AS secrets
    FROM searched),
matched AS (
    SELECT row, place, kind, shortest, generate_subscripts(steps, 1) AS number,
        unnest(steps) AS step, unnest(matches) AS match, unnest(secrets) AS secret
    FROM listed),
found AS (
    SELECT row, place, kind, sum(length(step)) OVER (PARTITION BY row, kind ORDER BY number) AS stop,
        stop - length(match) AS start
    FROM matched QUALIFY length(secret) >= shortest)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, place), '')) AS base_sha256
FROM numbered LEFT JOIN found USING (row) GROUP BY row, doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
words AS (SELECT row, lang, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM split),
ahead AS (
    SELECT lang, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS w
    FROM words),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM split GROUP BY lang),
frequent AS MATERIALIZED (
    SELECT lang, array_to_string(w[:size], ' ') AS phrase, size, count(*) AS a FROM ahead, range(1, 6) sizes(size)
    WHERE size <= len(w) GROUP BY ALL HAVING count(*) >= 100),
inside AS (
    SELECT lang, array_to_string(string_split(phrase, ' ')[low:high], ' ') AS phrase, max(a) AS longer
    FROM frequent, range(1, 6) lows(low), range(1, 6) highs(high)
    WHERE low <= high AND high <= size AND high - low + 1 < size GROUP BY 1, 2),
cuts AS (
    SELECT lang, phrase, a, k, array_to_string(string_split(phrase, ' ')[:k], ' ') AS head,
        array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS rest
    FROM frequent LEFT JOIN inside USING (lang, phrase), range(1, 5) places(k)
    WHERE k < size AND coalesce(longer, 0) < a),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, heads.a AS l, rests.a AS r, n,
        (1000::HUGEINT * cuts.a * n // (heads.a::HUGEINT * rests.a))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
