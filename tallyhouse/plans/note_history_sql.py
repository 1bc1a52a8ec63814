"""DuckDB SQL equivalents of the ``note_history`` queries."""

from tallyhouse.plans.inputs_sql import (
    CHANGES,
    CURRENT_NOTES,
    NOTES,
    TOTALS,
    json_scalar,
    number,
)

_NOTE_ENTRY = "customer_code, entry_date, 1 AS volume, amount - vat AS revenue"
_PAID = number(json_scalar("after_json", "da_thanh_toan"))


def _salvage_integer_sql(field_name: str) -> str:
    pattern = rf'"{field_name}"\s*:\s*"?([+-]?[0-9]+)["\s,}}]'
    last_match = f"regexp_extract_all(decode(msg_value, 'replace'), '{pattern}', 1)[-1]"
    return f"if(defect = 'not_json', try_cast({last_match} AS BIGINT), NULL)"


def _notes_as_of_sql(cutoff: str) -> str:
    return f"""{CHANGES}, {NOTES},
        known AS (SELECT l.*, {_PAID} AS paid
            FROM note_log l JOIN envelopes USING (msg_partition, msg_offset)
            WHERE l.committed_ms <= epoch_ms(TIMESTAMP '{cutoff}')),
        standing AS (
            SELECT r.*, da_thanh_toan AS paid
            FROM reportable r JOIN consignment_notes ON id_phieugui = note_id
            WHERE note_id NOT IN (SELECT note_id FROM known)
            UNION ALL
            SELECT note_id, customer_code, entry_date, amount, vat, paid FROM known
            QUALIFY lsn = max(lsn) OVER (PARTITION BY note_id) AND kind <> 'delete')"""


NOTES_MERGE_CURRENT = f"WITH {CURRENT_NOTES} SELECT * FROM current_notes"

REPORT_FROM_NOTE_STATE_STREAM = f"""WITH {CURRENT_NOTES}
    SELECT customer_code, entry_date, count(*) AS volume, sum(amount - vat) AS revenue
    FROM current_notes GROUP BY ALL"""

NOTE_VERSION_HISTORY = f"""WITH {CHANGES}
    SELECT note_id, lsn, customer_code, entry_date, revenue,
        try(epoch_ms(committed_ms)) AS valid_from,
        lead(try(epoch_ms(committed_ms))) OVER by_lsn AS valid_to,
        lead(lsn) OVER by_lsn IS NULL AS is_current
    FROM note_log WINDOW by_lsn AS (PARTITION BY note_id ORDER BY lsn) QUALIFY kind <> 'delete'"""

CHANGE_CHAIN_BREAKS = f"""WITH {CHANGES},
    sides AS (
        SELECT l.note_id, l.lsn,
            max((i.customer_code, i.entry_date, i.amount, i.vat)) FILTER (i.sign < 0) AS old,
            max((i.customer_code, i.entry_date, i.amount, i.vat)) FILTER (i.sign > 0) AS new
        FROM note_log l JOIN images i USING (msg_partition, msg_offset) GROUP BY ALL),
    paired AS (SELECT *, lag(lsn) OVER by_lsn AS previous_lsn, lag(new) OVER by_lsn AS left_behind
        FROM sides WINDOW by_lsn AS (PARTITION BY note_id ORDER BY lsn))
    SELECT note_id, lsn, previous_lsn,
        CASE WHEN left_behind IS NOT NULL AND old IS NULL THEN 'missing_before'
            WHEN left_behind IS NULL AND old IS NOT NULL THEN 'missing_insert'
            WHEN left_behind <> old THEN 'mismatch' END AS problem
    FROM paired WHERE previous_lsn IS NOT NULL AND problem IS NOT NULL"""

LEDGER_RECONCILIATION = f"""WITH {CURRENT_NOTES},
    booked AS (SELECT customer_code, entry_date, {TOTALS}
        FROM (SELECT {_NOTE_ENTRY} FROM reportable UNION ALL BY NAME FROM net) GROUP BY ALL),
    actual AS (SELECT customer_code, entry_date, {TOTALS}
        FROM (SELECT {_NOTE_ENTRY} FROM current_notes) GROUP BY ALL)
    SELECT customer_code, entry_date,
        coalesce(booked.volume, 0) AS booked_volume, coalesce(actual.volume, 0) AS actual_volume,
        coalesce(booked.revenue, 0) AS booked_revenue,
        coalesce(actual.revenue, 0) AS actual_revenue
    FROM booked FULL JOIN actual USING (customer_code, entry_date)
    WHERE booked_volume <> actual_volume OR booked_revenue <> actual_revenue"""

NOTES_NEEDING_RESYNC = f"""WITH {CHANGES},
    damaged AS (
        SELECT coalesce(note_id, {_salvage_integer_sql("id_phieugui")}) AS note_id, defect,
            coalesce(v.lsn, {_salvage_integer_sql("lsn")}) AS lsn,
            (v.msg_ts, msg_partition, msg_offset) AS arrival
        FROM verdicts v JOIN envelopes USING (msg_partition, msg_offset)
            LEFT JOIN typed_images USING (msg_partition, msg_offset)
        WHERE defect <> 'tombstone' AND (image IS NULL OR image = 'after' OR v.kind = 'delete'))
    SELECT note_id, max(lsn) AS damaged_lsn, last(defect ORDER BY arrival) AS reason,
        (SELECT max(lsn) FROM note_log good WHERE good.note_id = d.note_id) AS last_good_lsn,
        count(*) AS dead_letters
    FROM damaged d
    WHERE NOT EXISTS (FROM note_log good WHERE good.note_id = d.note_id AND
        if(d.lsn IS NULL, (msg_ts, msg_partition, msg_offset) > d.arrival, good.lsn >= d.lsn))
    GROUP BY note_id"""

CUSTOMER_REVENUE_BRIDGE = f"""WITH {CURRENT_NOTES},
    sides AS (SELECT o.customer_code AS was, c.customer_code AS is_now,
            o.amount - o.vat AS old, c.amount - c.vat AS new
        FROM reportable o FULL JOIN current_notes c USING (note_id)),
    own AS (SELECT unnest(list_distinct([was, is_now])) AS customer_code, * FROM sides)
    SELECT customer_code,
        sum(if(was = customer_code, old, 0)) AS opening,
        sum(if(was IS NULL, new, 0)) AS added,
        sum(if(is_now IS NULL, old, 0)) AS removed,
        sum(if(was <> customer_code, old, 0)) AS moved_in,
        sum(if(is_now <> customer_code, old, 0)) AS moved_out,
        sum(if(is_now = customer_code AND was IS NOT NULL, new - old, 0)) AS repriced,
        sum(if(is_now = customer_code, new, 0)) AS closing
    FROM own GROUP BY customer_code"""

REPAIRED_CHANGE_LEDGER = f"""WITH {CHANGES}, {NOTES},
    valued AS (SELECT *, struct_pack(customer_code, entry_date, amount, vat) AS note FROM images),
    sides AS (
        SELECT l.note_id, l.lsn,
            max(note) FILTER (v.sign < 0) AS claimed, max(note) FILTER (v.sign > 0) AS new
        FROM note_log l JOIN valued v USING (msg_partition, msg_offset) GROUP BY ALL),
    starts AS (SELECT note_id, struct_pack(customer_code, entry_date, amount, vat) AS exported_note
        FROM reportable),
    steps AS (SELECT *, lag(new, 1, exported_note) OVER (PARTITION BY note_id ORDER BY lsn) AS old
        FROM sides LEFT JOIN starts USING (note_id)),
    entries AS (SELECT *, 'before' AS image, -1 AS counter, old AS note FROM steps
        UNION ALL SELECT *, 'after', 1, new FROM steps)
    SELECT note_id, lsn, image, note.customer_code, note.entry_date, counter,
        counter * (note.amount - note.vat) AS revenue, claimed IS DISTINCT FROM old AS repaired
    FROM entries WHERE note IS NOT NULL"""

CUSTOMER_REPORT_AS_OF = f"""WITH {_notes_as_of_sql("2024-02-29 16:59:59.999")}
    SELECT customer_code, entry_date, count(*) AS volume, sum(amount - vat) AS revenue
    FROM standing GROUP BY ALL"""

RECEIVABLES_AGING = f"""WITH {_notes_as_of_sql("2024-03-24 16:59:59.999")}
    SELECT customer_code, count(*) AS unpaid_notes, min(entry_date) AS oldest_date,
        sum(if(age <= 7, amount, 0)) AS up_to_7_days,
        sum(if(age BETWEEN 8 AND 30, amount, 0)) AS up_to_30_days,
        sum(if(age BETWEEN 31 AND 60, amount, 0)) AS up_to_60_days,
        sum(if(age > 60, amount, 0)) AS older
    FROM (SELECT *, DATE '2024-03-24' - entry_date AS age FROM standing WHERE paid = 0)
    GROUP BY ALL"""

CHANGES_DEDUP_STREAM = f"""WITH {CHANGES}
    SELECT note_id, lsn, kind, customer_code, entry_date, revenue FROM note_log"""

UNPAID_NOTES_STREAM = f"""WITH {CHANGES},
    timed AS (SELECT l.*, {_PAID} AS paid
        FROM note_log l JOIN envelopes USING (msg_partition, msg_offset)
        WHERE l.committed_ms IS NOT NULL),
    opened AS (SELECT *, committed_ms::HUGEINT + 72 * 3600000 AS deadline FROM timed
        QUALIFY lsn = min(lsn) OVER (PARTITION BY note_id) AND op = 'c' AND paid = 0)
    SELECT o.note_id, o.customer_code, try(epoch_ms(o.committed_ms)) AS created_at,
        CASE WHEN s.kind = 'delete' THEN 'cancelled' WHEN s.paid = 1 THEN 'paid'
            WHEN (SELECT max(committed_ms) FROM timed) > deadline THEN 'overdue'
            ELSE 'pending' END AS outcome,
        try(epoch_ms(s.committed_ms)) AS settled_at
    FROM opened o LEFT JOIN (FROM timed WHERE kind = 'delete' OR paid = 1) s
        ON s.note_id = o.note_id AND s.committed_ms <= deadline
    QUALIFY row_number() OVER (PARTITION BY o.note_id ORDER BY s.lsn) = 1"""
