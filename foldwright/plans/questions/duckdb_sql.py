"""DuckDB reference SQL that tests use to verify the question queries."""

import re
from string import ascii_lowercase, ascii_uppercase

from foldwright.functions.text import TEXT_REPLACEMENTS

_ASCII_SPACE = r"'[ \t\n\v\f\r]+'"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _lowercase_sql(column: str) -> str:
    return (
        f"translate(coalesce({column}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )


def _clean_text_sql(column: str) -> str:
    expr = (
        f"trim(regexp_replace({_lowercase_sql(column)}, {_ASCII_SPACE}, ' ', 'g'), ' ')"
    )
    expr = f"regexp_replace({expr}, '[^a-z0-9^,!./''+:;<=-]', ' ', 'g')"
    for pattern, replacement in TEXT_REPLACEMENTS:
        if isinstance(pattern, re.Pattern):
            # DuckDB regexes do not support lookbehind, so capture the digit instead.
            expr = rf"regexp_replace({expr}, '([0-9])k', '\1{replacement}', 'g')"
        else:
            expr = f"replace({expr}, {_quote_literal(pattern)}, {_quote_literal(replacement)})"
    return f"regexp_replace({expr}, ' +', ' ', 'g')"


CLEAN_TEXT = f"""
SELECT pair_id, {_clean_text_sql("question1")} AS clean1, {_clean_text_sql("question2")} AS clean2
FROM question_pairs
"""

STOPWORD_REMOVAL = f"""
WITH split AS (
    SELECT pair_id,
           [w FOR w IN regexp_split_to_array({_lowercase_sql("question1")}, {_ASCII_SPACE}) IF w <> ''] a,
           [w FOR w IN regexp_split_to_array({_lowercase_sql("question2")}, {_ASCII_SPACE}) IF w <> ''] b,
           string_split('a an and are as at can do does for how i if in is it my of on or that the '
                        || 'to was what when where which who why with you', ' ') AS stops
    FROM question_pairs
)
SELECT pair_id,
       coalesce(array_to_string([w FOR w IN a IF NOT list_contains(stops, w)], ' '), '') AS kept1,
       coalesce(array_to_string([w FOR w IN b IF NOT list_contains(stops, w)], ' '), '') AS kept2,
       len([w FOR w IN a || b IF list_contains(stops, w)])::INT AS n_removed
FROM split
"""

_TOKENS = f"""
lists AS MATERIALIZED (
    SELECT pair_id, regexp_extract_all(clean1, '[a-z0-9]+') AS tokens1,
           regexp_extract_all(clean2, '[a-z0-9]+') AS tokens2
    FROM ({CLEAN_TEXT})
),
tokens AS (
    SELECT pair_id, 1 AS side, unnest(tokens1) AS token, generate_subscripts(tokens1, 1) AS place
    FROM lists
    UNION ALL SELECT pair_id, 2, unnest(tokens2), generate_subscripts(tokens2, 1) FROM lists
),
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token)::INT AS token_index,
           count(*) AS occurrences
    FROM tokens GROUP BY token QUALIFY token_index < 200000
)"""

VOCABULARY = f"WITH {_TOKENS} SELECT * FROM vocabulary"

SEQUENCES = f"""
WITH {_TOKENS},
indexed AS (
    SELECT pair_id, list(token_index ORDER BY place) FILTER (side = 1) AS indexes1,
           list(token_index ORDER BY place) FILTER (side = 2) AS indexes2
    FROM tokens JOIN vocabulary USING (token) GROUP BY pair_id
)
SELECT pair_id, (repeat([0], 30) || coalesce(indexes1, []))[-30:] AS sequence1,
       (repeat([0], 30) || coalesce(indexes2, []))[-30:] AS sequence2, is_duplicate
FROM question_pairs LEFT JOIN indexed USING (pair_id)
"""

EMBEDDING_MATRIX = f"""
WITH {_TOKENS}
SELECT token_index, token, word IS NOT NULL AS found,
       coalesce(vector, repeat([0::FLOAT], 300)) AS vector
FROM (SELECT token_index, token FROM vocabulary UNION ALL SELECT 0, NULL)
LEFT JOIN word_vectors ON word = token
"""

PAIR_FEATURES = f"""
WITH {_TOKENS},
elements AS (
    SELECT word AS token, unnest(vector)::DOUBLE AS number, generate_subscripts(vector, 1) AS axis
    FROM word_vectors
),
pooled AS (
    SELECT pair_id, axis, coalesce(avg(number) FILTER (side = 1), 0) AS a,
           coalesce(avg(number) FILTER (side = 2), 0) AS b
    FROM tokens JOIN elements USING (token) GROUP BY pair_id, axis
),
compared AS (
    SELECT pair_id, sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS cosine,
           sum(abs(a - b)) AS difference
    FROM pooled GROUP BY pair_id
)
SELECT pair_id, len(tokens1)::INT AS n_tokens1, len(tokens2)::INT AS n_tokens2, cosine,
       coalesce(difference, 0) AS abs_difference,
       len(list_intersect(tokens1, tokens2)) / nullif(len(list_distinct(tokens1 || tokens2)), 0)
           AS shared_share
FROM lists LEFT JOIN compared USING (pair_id)
"""

CLASS_WEIGHTS = """
SELECT is_duplicate, count(*) AS n_pairs, n_pairs / sum(count(*)) OVER () AS observed_share,
       if(is_duplicate = 1, 0.175, 0.825)::DOUBLE AS target_share,
       target_share / observed_share AS weight
FROM question_pairs WHERE is_duplicate IS NOT NULL GROUP BY is_duplicate
"""

MEAN_DUPLICATE_PROBABILITY = """
SELECT pair_id, count(probability) AS n_models, avg(probability) AS probability
FROM question_pairs LEFT JOIN (SELECT DISTINCT * FROM question_scores) USING (pair_id)
WHERE is_duplicate IS NULL
GROUP BY pair_id
"""
