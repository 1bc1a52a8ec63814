"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""


def _build_shingles_sql(words: str, width: str) -> str:
    """Build a SQL expression for the distinct shingles of ``width`` words.

    A list shorter than ``width`` produces a single shingle, and an empty list produces none.
    """
    starts_sql = f"range(1, if(len({words}) > 0, greatest(len({words}) - {width} + 1, 1), 0) + 1)"
    shingle_sql = f"array_to_string({words}[start:start + {width} - 1], ' ')"
    return f"list_distinct(list_transform({starts_sql}, lambda start: {shingle_sql}))"


_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{_LETTERS.upper()}', '{_LETTERS}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    sets AS MATERIALIZED (SELECT doc_id, {_build_shingles_sql("words", "4")} AS shingles
        FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents)),
    members AS MATERIALIZED (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (SELECT a.doc_id AS origin, b.doc_id AS target
        FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (SELECT doc_id, doc_id AS origin FROM sets
        UNION SELECT doc_id, target FROM reached JOIN links USING (origin))
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
        USING (doc_id)"""

BENCHMARK_CONTAMINATION = f"""
    WITH items AS MATERIALIZED (SELECT item_id, width, {_build_shingles_sql("words", "width")} AS shingles
        FROM (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 5) AS width FROM benchmark)
        WHERE width >= 3),
    sought AS (SELECT item_id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
    present AS (SELECT DISTINCT doc_id, unnest({_build_shingles_sql("words", "width")}) AS shingle
        FROM (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
            (SELECT DISTINCT width FROM items)),
    leaks AS (SELECT doc_id, item_id, count(*) / size AS containment
        FROM present JOIN sought USING (shingle)
        GROUP BY doc_id, item_id, size HAVING 100 * count(*) >= 80 * size)
    SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
        first(item_id ORDER BY containment DESC, item_id) AS item_id,
        coalesce(max(containment), 0) AS containment
    FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""

WARC_ROUND_TRIP = f"""
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload,
            unhex(sha1(payload))::BIT::VARCHAR AS bits,
            min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(list_transform(range(1, 160, 5),
            lambda start: '{_LETTERS.upper()}234567'[('0b' || bits[start:start + 4])::INT + 1]), '')
            AS payload_digest,
        if(page_id = first_id, 'response', 'revisit') AS record_type,
        nullif(first_id, page_id) AS refers_to
    FROM payloads"""
