"""DuckDB reference SQL for the ``feed`` queries."""

from tallyhouse.plans.inputs_sql import (
    CHANGES,
    DEDUP_ORDER,
    decode_base64,
    json_scalar,
    number,
    utc_day,
    with_decimal,
)

_SCALE = number(json_scalar("encoded", "scale"))
_VALUE = json_scalar("encoded", "value")
_BOTH_TOPICS = """both_topics AS (SELECT 'consignment_topic' AS source, * FROM consignment_topic
    UNION ALL SELECT 'product_topic', * FROM product_topic)"""

CONSIGNMENT_CHANGES_DECODED = f"""WITH {CHANGES}
    SELECT msg_partition, msg_offset, msg_ts, kind,
        b.customer_code AS before_customer, b.entry_date AS before_date,
        b.amount AS before_amount, b.vat AS before_vat,
        a.customer_code AS after_customer, a.entry_date AS after_date,
        a.amount AS after_amount, a.vat AS after_vat
    FROM (FROM images WHERE image = 'before') b
    FULL JOIN (FROM images WHERE image = 'after') a
        USING (msg_partition, msg_offset, msg_ts, kind)"""

CHANGE_DEAD_LETTERS = f"""WITH {CHANGES}
    SELECT msg_partition, msg_offset, coalesce(defect, 'incomplete_update') AS reason
    FROM verdicts WHERE defect IS NOT NULL OR incomplete"""

CHANGE_KIND_COUNTS = f"""WITH {CHANGES}
    SELECT window_day, coalesce(kind, 'none') AS kind, coalesce(op, 'missing') AS op,
        count(*) AS messages
    FROM envelopes GROUP BY 1, 2, 3"""

VARSCALE_DECIMAL_DECODE = f"""WITH {CHANGES},
    numbers AS (SELECT *, fields -> field AS encoded
        FROM (SELECT *, unnest(['tong_vat', 'tong_cuoc_vnd']) AS field FROM raw_images)
        WHERE (fields ->> field) IS NOT NULL)
    SELECT msg_partition, msg_offset, image, field, decoded
    FROM {with_decimal("numbers", decode_base64(_VALUE), _SCALE, 18, "decoded")}"""

VARSCALE_DECIMAL_AS_WRITTEN = f"""WITH {CHANGES},
    numbers AS (SELECT msg_partition, msg_offset,
            coalesce(after_json, before_json) -> 'tong_vat' AS encoded
        FROM envelopes),
    misread AS {with_decimal("numbers", f"encode({_VALUE})", _SCALE, 18, "as_written")}
    SELECT msg_partition, msg_offset, as_written, decoded
    FROM {with_decimal("misread", decode_base64(_VALUE), _SCALE, 18, "decoded")}
    WHERE {_SCALE} IS NOT NULL AND {_VALUE} <> ''"""

# A field has changed if any node of its JSON tree differs between the before and after images,
# ignoring null object members.
CHANGED_FIELD_COUNTS = f"""WITH {CHANGES},
    members AS (SELECT msg_partition, msg_offset, image, member.key AS field, member.value
        FROM raw_images JOIN verdicts USING (msg_partition, msg_offset), json_each(fields) member
        WHERE defect IS NULL AND kind = 'update'),
    suspects AS (FROM members
        QUALIFY count(*) OVER (PARTITION BY msg_partition, msg_offset, field, value) = 1),
    nodes AS (SELECT msg_partition, msg_offset, field, node.fullkey,
            if(node.type IN ('OBJECT', 'ARRAY'), node.type, '=' || (node.value ->> '$')) AS text
        FROM suspects, json_tree(suspects.value) node
        WHERE node.type <> 'NULL' OR ends_with(node.fullkey, ']')),
    differing AS (SELECT DISTINCT msg_partition, msg_offset, field FROM nodes
        GROUP BY msg_partition, msg_offset, field, fullkey, text HAVING count(*) = 1)
    SELECT field, count(*) AS updates, count(*) FILTER (changed = 1) AS sole_updates
    FROM (SELECT *, count(*) OVER (PARTITION BY msg_partition, msg_offset) AS changed
        FROM differing)
    GROUP BY ALL"""

IMAGE_FIELD_PROFILE = f"""WITH {CHANGES},
    main AS (SELECT window_day, coalesce(after_json, before_json) AS fields,
            count(*) OVER (PARTITION BY window_day) AS day_images
        FROM envelopes WHERE kind IS NOT NULL)
    SELECT window_day, member.key AS field, count(*) FILTER (member.type <> 'NULL') AS filled,
        count(*) FILTER (member.type = 'NULL') AS nulls, day_images - count(*) AS absent
    FROM main, json_each(fields) member GROUP BY window_day, member.key, day_images"""

TOPIC_OFFSET_AUDIT = f"""WITH {_BOTH_TOPICS},
    spaced AS (SELECT *, coalesce(msg_offset - 1 - lag(msg_offset)
            OVER (PARTITION BY source, msg_partition ORDER BY msg_offset), 0) AS gap
        FROM both_topics)
    SELECT source, msg_partition, count(*) AS messages, count(*) - count(msg_value) AS tombstones,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets,
        max(gap) AS largest_gap
    FROM spaced GROUP BY ALL"""

LATE_MESSAGE_AUDIT = f"""
    WITH marked AS (SELECT {utc_day("msg_ts")} AS window_day, epoch_us(msg_ts) AS sent,
            max(epoch_us(msg_ts)) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS high_mark
        FROM consignment_topic)
    SELECT window_day, count(*) AS messages,
        count(*) FILTER (high_mark - sent > 300000000) AS late_messages,
        count(*) FILTER (high_mark >= epoch_us(window_day + 1) + 300000000) AS past_window,
        max(high_mark - sent) // 1000 AS max_lag_ms
    FROM marked GROUP BY window_day"""

COMMIT_DELAY_AUDIT = f"""WITH {CHANGES},
    timed AS (SELECT *, try(epoch_us(msg_ts) // 1000 - committed_ms) AS delay,
            {number(json_scalar("coalesce(after_json, before_json)", "id_phieugui"), "BIGINT")} AS id,
            id IS NULL OR lsn IS NULL AS unplaced
        FROM envelopes WHERE delay IS NOT NULL),
    firsts AS (
        SELECT window_day, delay, if(unplaced, 1, count(*) OVER (PARTITION BY id, lsn)) AS copies
        FROM timed QUALIFY unplaced OR row_number() OVER (PARTITION BY id, lsn {DEDUP_ORDER}) = 1)
    SELECT window_day, count(*) AS changes, count(*) FILTER (delay > 1000) AS over_second,
        count(*) FILTER (delay > 60000) AS over_minute,
        count(*) FILTER (delay > 3600000) AS over_hour, max(delay) AS max_delay_ms,
        sum(copies - 1)::BIGINT AS resent
    FROM firsts GROUP BY ALL"""

TOPIC_HOT_KEYS = f"""WITH {_BOTH_TOPICS}
    SELECT source, msg_partition,
        row_number() OVER (same_partition ORDER BY msg_key IS NULL, count(*) DESC, msg_key)::INT
            AS place,
        coalesce(try(decode(msg_key)), hex(msg_key)) AS key_text, count(*) AS messages,
        count(*) / sum(count(*)) OVER same_partition AS share
    FROM both_topics GROUP BY source, msg_partition, msg_key
    WINDOW same_partition AS (PARTITION BY source, msg_partition)
    QUALIFY place <= 3 AND msg_key IS NOT NULL"""

TOPIC_LATEST_PER_KEY = """
    SELECT msg_partition, msg_offset, msg_ts, count(*) OVER same_key - 1 AS superseded
    FROM product_topic WHERE msg_key IS NOT NULL
    WINDOW same_key AS (PARTITION BY msg_partition, msg_key)
    QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL"""
