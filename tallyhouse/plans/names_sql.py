"""DuckDB reference SQL for the ``names`` queries."""

from tallyhouse.plans.inputs_sql import NAMES

NAME_FREQUENCY_REPORT = f"WITH {NAMES} SELECT * FROM name_counts"

NAME_FREQUENCY_TOP20 = f"""WITH {NAMES}
    SELECT row_number() OVER (ORDER BY total_number DESC, hero_name)::INT AS place, *
    FROM name_counts QUALIFY place <= 20"""

DISTINCT_NAME_COUNT = f"""WITH {NAMES}
    SELECT count(DISTINCT hero_name) AS distinct_names, count(hero_name) AS named_lines,
        count(*) - count(hero_name) AS dropped_lines
    FROM line_names"""

# DuckDB lacks Unicode's special lowercasing rules for dotted capital I and final sigma,
# so apply them explicitly.
NAME_SPELLING_VARIANTS = rf"""WITH {NAMES},
    lowered AS (
        SELECT *, lower(regexp_replace(replace(nfc_normalize(hero_name), 'İ', 'i' || chr(775)),
            '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lower_case
        FROM name_counts)
    SELECT trim(regexp_replace(lower_case, '[ \t]+', ' ', 'g'), ' ') AS folded_name,
        count(*) AS spellings, sum(total_number)::BIGINT AS total_number,
        first(hero_name ORDER BY total_number DESC, hero_name) AS usual_spelling
    FROM lowered WHERE folded_name <> '' GROUP BY ALL HAVING count(*) > 1"""

NAME_FREQUENCY_STREAM = f"""WITH {NAMES}
    SELECT hero_name, count(*) AS total_number, min(file_ts) AS first_seen,
        max(file_ts) AS last_seen
    FROM line_names WHERE hero_name IS NOT NULL GROUP BY ALL"""
