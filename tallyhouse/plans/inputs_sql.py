"""DuckDB CTEs and helpers that define the inputs for this package's ``*_sql`` modules.

They share no logic with the Spark code and favour readability over performance.
"""

from __future__ import annotations


def number(expr: str, sql_type: str = "INTEGER") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def parse_date(expr: str) -> str:
    valid_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"if({valid_format}, try_cast({expr} AS DATE), NULL)"


def parse_money(expr: str) -> str:
    valid_format = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    in_range = f"try_cast({expr} AS DECIMAL(38, 18)) IS NOT NULL"
    return (
        f"if({valid_format} AND {in_range}, try_cast({expr} AS DECIMAL(38, 6)), NULL)"
    )


def utc_day(timestamp: str, offset_hours: int = 0) -> str:
    return (
        f"(make_timestamp(epoch_us({timestamp})) + INTERVAL {offset_hours} HOUR)::DATE"
    )


def decode_base64(expr: str) -> str:
    pattern = "([A-Za-z0-9+/]{4})*[A-Za-z0-9+/]{2}([A-Za-z0-9+/]{2}|[A-Za-z0-9+/]=|==)"
    return f"if(regexp_full_match({expr}, '{pattern}'), try(from_base64({expr})), NULL)"


def with_decimal(
    relation: str, raw_bytes: str, scale: str, output_scale: int, alias: str
) -> str:
    """Build a subquery that adds a decimal column named ``alias`` to ``relation``.

    The value is the two's-complement integer in ``raw_bytes`` multiplied by 10^-``scale``.
    """
    return f"""(
        SELECT * EXCLUDE (_hex, _integer, _digits, _scale, _padded),
            if(length(_digits) <= 38 AND (_integer = 0 OR length(_digits) - _scale <= 20),
                try_cast(if(_integer < 0, '-', '') || _padded[:160 - _scale] || '.'
                    || _padded[161 - _scale:161 - _scale + {output_scale}] AS DECIMAL(38, {output_scale})),
                NULL) AS {alias}
        FROM (
            SELECT *, hex({raw_bytes}) AS _hex,
                try(list_reduce(
                    list_transform(string_split(_hex, ''), lambda d: ('0x' || d)::INT::HUGEINT),
                    lambda total, digit: total * 16 + digit,
                    if(_hex >= '8', -1, 0)::HUGEINT)) AS _integer,
                ltrim(_integer::VARCHAR, '-') AS _digits,
                if({scale} IS NULL, NULL, least(greatest({scale}, -40), 100)) AS _scale,
                lpad(_digits, 160, '0') || repeat('0', 60) AS _padded
            FROM {relation}))"""


def json_scalar(document: str, path: str) -> str:
    """Build SQL that extracts a JSON scalar as text, or null for an object or array."""
    value = f"json_extract_string({document}, '$.{path}')"
    return (
        f"if(json_type({document}, '$.{path}') IN ('OBJECT', 'ARRAY'), NULL, {value})"
    )


def _validate_lines_sql(
    source: str, table: str, numeric_positions: tuple[int, ...], num_fields: int
) -> str:
    trimmed = r"regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    first_number, second_number = (
        number(f"parts[{position}]") for position in numeric_positions
    )
    return f"""
        SELECT '{source}' AS source, *, {first_number} AS first_number, {second_number} AS second_number,
            CASE WHEN len(parts) < {num_fields} OR list_contains(parts[:{num_fields}], '')
                    THEN 'missing_field'
                WHEN first_number IS NULL OR second_number IS NULL THEN 'bad_number'
                WHEN first_number <= 0 OR second_number <= 0 THEN 'not_positive' END AS reason
        FROM (
            SELECT *, list_transform(string_split(line_text, ','), lambda part: {trimmed}) AS parts
            FROM {table})"""


def _parse_envelopes_sql(table: str) -> str:
    def extract_image(name: str) -> str:
        return f"if(json_type(doc, '$.payload.{name}') = 'OBJECT', doc -> '$.payload.{name}', NULL)"

    return f"""
        SELECT *, {utc_day("msg_ts")} AS window_day,
            {extract_image("before")} AS before_json, {extract_image("after")} AS after_json,
            CASE WHEN before_json IS NOT NULL AND after_json IS NOT NULL THEN 'update'
                WHEN after_json IS NOT NULL THEN 'insert'
                WHEN before_json IS NOT NULL THEN 'delete' END AS kind,
            {json_scalar("doc", "payload.op")} AS op,
            {number(json_scalar("doc", "payload.source.lsn"), "BIGINT")} AS lsn,
            {number(json_scalar("doc", "payload.source.ts_ms"), "BIGINT")} AS committed_ms
        FROM (SELECT *, try(decode(msg_value)) AS value_text,
                CASE WHEN json_valid(value_text) AND regexp_matches(value_text, '^[[:space:]]*[{{]')
                    THEN value_text END AS doc
            FROM {table})"""


DEDUP_ORDER = "ORDER BY msg_ts, msg_partition, msg_offset"

NAMES = """
    line_names AS (SELECT *, nullif(string_split(line_text, '"')[2], '') AS hero_name
        FROM name_lines),
    name_counts AS (SELECT hero_name, count(*) AS total_number
        FROM line_names WHERE hero_name IS NOT NULL GROUP BY ALL)"""

RECORDS = f"""
    checked AS ({_validate_lines_sql("users", "user_lines", (1, 3), 3)}
        UNION ALL {_validate_lines_sql("products", "product_lines", (1, 3), 3)}
        UNION ALL {_validate_lines_sql("wishes", "wish_lines", (1, 2), 2)}),
    users AS (SELECT file_ts, first_number AS id, parts[2] AS name, second_number AS age
        FROM checked WHERE source = 'users' AND reason IS NULL),
    products AS (SELECT file_ts, first_number AS id, parts[2] AS name, second_number AS quantity
        FROM checked WHERE source = 'products' AND reason IS NULL),
    wishes AS (SELECT file_ts, {utc_day("file_ts")} AS wish_day,
            first_number AS user_id, second_number AS product_id
        FROM checked WHERE source = 'wishes' AND reason IS NULL),
    links AS (SELECT DISTINCT user_id, product_id FROM wishes)"""

PRODUCT_CHANGES = f"""
    product_changes AS (
        SELECT *, {number(json_scalar("before_json", "id"))} AS before_id,
            {number(json_scalar("after_json", "id"))} AS after_id,
            coalesce(after_id, before_id) AS product_id,
            {json_scalar("before_json", "name")} AS before_name,
            {number(json_scalar("before_json", "quantity"))} AS before_quantity,
            {json_scalar("after_json", "name")} AS after_name,
            {number(json_scalar("after_json", "quantity"))} AS after_quantity
        FROM ({_parse_envelopes_sql("product_topic")})
        WHERE kind IS NOT NULL AND (before_json IS NULL) = (before_id IS NULL)
            AND (after_json IS NULL) = (after_id IS NULL)),
    product_log AS (SELECT * FROM product_changes WHERE lsn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, lsn {DEDUP_ORDER}) = 1)"""

_VAT_BYTES = decode_base64(json_scalar("fields", "tong_vat.value"))
_VAT_SCALE = number(json_scalar("fields", "tong_vat.scale"))

CHANGES = f"""
    envelopes AS MATERIALIZED ({_parse_envelopes_sql("consignment_topic")}),
    raw_images AS (
        SELECT msg_partition, msg_offset, 'before' AS image, before_json AS fields
        FROM envelopes WHERE before_json IS NOT NULL
        UNION ALL
        SELECT msg_partition, msg_offset, 'after', after_json
        FROM envelopes WHERE after_json IS NOT NULL),
    typed_images AS MATERIALIZED (
        SELECT msg_partition, msg_offset, image,
            {number(json_scalar("fields", "id_phieugui"), "BIGINT")} AS note_id,
            {json_scalar("fields", "ma_khgui")} AS customer_code,
            {parse_date("left(fields ->> 'ngay_nhap_may', 10)")} AS entry_date,
            {parse_money(json_scalar("fields", "tong_tien"))} AS amount,
            if((fields ->> 'tong_vat') IS NULL, 0, decoded_vat) AS vat
        FROM {with_decimal("raw_images", _VAT_BYTES, _VAT_SCALE, 6, "decoded_vat")}),
    verdicts AS (
        SELECT msg_partition, msg_offset, msg_ts, window_day, kind, op, lsn, committed_ms,
            coalesce(op = 'u' AND kind = 'insert', false) AS incomplete,
            CASE WHEN bool_or(msg_value IS NULL) THEN 'tombstone'
                WHEN bool_or(doc IS NULL) THEN 'not_json'
                WHEN kind IS NULL THEN 'no_image'
                WHEN bool_or(coalesce(length(customer_code) > 36, true)) THEN 'bad_customer'
                WHEN bool_or(entry_date IS NULL) THEN 'bad_date'
                WHEN bool_or(amount IS NULL) THEN 'bad_amount'
                WHEN bool_or(vat IS NULL) THEN 'bad_vat' END AS defect
        FROM envelopes LEFT JOIN typed_images USING (msg_partition, msg_offset)
        GROUP BY msg_partition, msg_offset, msg_ts, window_day, kind, op, lsn, committed_ms),
    images AS (
        SELECT *, amount - vat AS revenue, if(image = 'after', 1, -1) AS sign,
            image = 'after' OR kind = 'delete' AS is_main
        FROM verdicts JOIN typed_images USING (msg_partition, msg_offset) WHERE defect IS NULL),
    net AS (SELECT msg_ts, window_day, customer_code, entry_date,
            sign AS volume, sign * revenue AS revenue
        FROM images WHERE NOT incomplete),
    gross AS (SELECT msg_ts, window_day, customer_code, entry_date,
            if(kind = 'update', 0, sign) AS volume, sign * revenue AS revenue
        FROM images WHERE is_main),
    note_log AS (SELECT * FROM images WHERE is_main AND note_id IS NOT NULL AND lsn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY note_id, lsn {DEDUP_ORDER}) = 1)"""

NOTES = """
    exported AS (
        SELECT id_phieugui AS note_id, ma_khgui AS customer_code, ngay_nhap_may::DATE AS entry_date,
            tong_tien::DECIMAL(38, 6) AS amount, coalesce(tong_vat, 0)::DECIMAL(38, 6) AS vat
        FROM consignment_notes WHERE ngay_nhap_may IS NOT NULL AND tong_tien IS NOT NULL),
    reportable AS (SELECT * FROM exported WHERE length(customer_code) <= 36)"""

CURRENT_NOTES = f"""{CHANGES}, {NOTES},
    current_notes AS (
        SELECT *, NULL::BIGINT AS last_lsn FROM reportable ANTI JOIN note_log USING (note_id)
        UNION ALL
        SELECT note_id, customer_code, entry_date, amount, vat, lsn FROM note_log
        QUALIFY lsn = max(lsn) OVER (PARTITION BY note_id) AND kind <> 'delete')"""

STORED = """
    stored AS (SELECT ma_khgui AS customer_code, ngay_nhap_may AS entry_date,
            san_luong::BIGINT AS volume, doanh_thu::DECIMAL(38, 6) AS revenue
        FROM customer_report)"""

# The constant prefix and suffix around an upsert statement's values.
STATEMENT_HEAD = (
    "INSERT INTO test (ma_khgui, ngay_nhap_may, san_luong, doanh_thu) VALUES ("
)
STATEMENT_TAIL = (
    ") ON CONFLICT (ma_khgui, ngay_nhap_may) DO UPDATE SET "
    "san_luong = test.san_luong + EXCLUDED.san_luong, "
    "doanh_thu = test.doanh_thu + EXCLUDED.doanh_thu"
)
_STATEMENT_VALUES = "'((?:[^']|'')*)', '([^',]*)', ([^,]*), ([^,]*)"
_STATEMENT = rf"$pattern$^\Q{STATEMENT_HEAD}\E{_STATEMENT_VALUES}\Q{STATEMENT_TAIL}\E *$$pattern$"

STATEMENTS = f"""
    checked_lines AS (
        SELECT file_name, line_text, replace(part.code, '''''', '''') AS customer_code,
            {parse_date("part.day")} AS entry_date, {number("part.volume")} AS volume,
            {parse_money("part.revenue")} AS revenue,
            CASE WHEN NOT regexp_matches(line_text, {_STATEMENT}) THEN 'not_a_statement'
                WHEN length(customer_code) > 36 THEN 'bad_customer'
                WHEN entry_date IS NULL THEN 'bad_date'
                WHEN volume IS NULL THEN 'bad_volume'
                WHEN revenue IS NULL THEN 'bad_revenue' END AS reason
        FROM (SELECT *, regexp_extract(line_text, {_STATEMENT},
                ['code', 'day', 'volume', 'revenue']) AS part
            FROM statement_lines)),
    statements AS (FROM checked_lines WHERE reason IS NULL)"""

TOTALS = "sum(volume)::BIGINT AS volume, sum(revenue) AS revenue"


def additive_upsert_sql(deltas: str, *extra_columns: str) -> str:
    """Build a query that adds ``deltas`` to the stored report; null stored totals stay null."""
    return f"""
        SELECT customer_code, entry_date,
            if(s.entry_date IS NULL, 0, s.volume) + coalesce(c.volume, 0) AS volume,
            if(s.entry_date IS NULL, 0, s.revenue) + coalesce(c.revenue, 0) AS revenue
            {"".join(f", {column}" for column in extra_columns)}
        FROM stored s
        FULL JOIN (SELECT customer_code, entry_date, {TOTALS} FROM {deltas} GROUP BY ALL) c
            USING (customer_code, entry_date)"""
