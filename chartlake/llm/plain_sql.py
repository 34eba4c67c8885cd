"""Reference DuckDB SQL over ``documents`` that defines the expected output of some corpus queries.

It is written for clarity rather than scale. The tests compare the Spark queries against it.
"""

from __future__ import annotations

PHRASE_COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, row_number() OVER () AS piece, regexp_extract_all(text, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(string_split_regex(text, '[.,;:!?\x0A-\x0D]')) AS text FROM lowered)
), suffixes AS (
    SELECT lang, word AS one, one || ' ' || lead(word, 1) OVER onward AS two,
           two || ' ' || lead(word, 2) OVER onward AS three,
           three || ' ' || lead(word, 3) OVER onward AS four
    FROM (SELECT lang, piece, unnest(words) AS word, unnest(range(len(words))) AS place FROM pieces)
    WINDOW onward AS (PARTITION BY piece ORDER BY place)
), occurrences AS (
    SELECT lang, unnest([one, two, three, four]) AS phrase FROM suffixes
), counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM occurrences WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING count(*) >= 30
), weakest AS (
    SELECT cut.lang, cut.phrase, cut.f AS a, head.f AS l, rest.f AS r,
           (2000000::HUGEINT * cut.f // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) cut
    JOIN counts head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counts rest ON rest.lang = cut.lang AND rest.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(f) AS longer
    FROM counts, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
LEFT JOIN inside USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""
