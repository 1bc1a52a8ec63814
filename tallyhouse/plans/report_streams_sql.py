"""DuckDB SQL that computes the final results of the ``report_streams`` jobs."""

from tallyhouse.plans.inputs_sql import (
    CHANGES,
    STATEMENTS,
    STORED,
    TOTALS,
    additive_upsert_sql,
    utc_day,
)

CONSIGNMENT_REPORT_STREAM = f"""WITH {CHANGES}
    SELECT window_day, customer_code, strftime(entry_date, '%Y-%m-%d') AS entry_date, {TOTALS}
    FROM gross GROUP BY ALL"""

REPORT_STATEMENT_APPLY_STREAM = (
    f"WITH {STATEMENTS}, {STORED} {additive_upsert_sql('statements')}"
)

CONSIGNMENT_REPORT_END_TO_END = (
    f"WITH {CHANGES}, {STORED} {additive_upsert_sql('gross')}"
)

REPORT_SNAPSHOT_OVERWRITE_STREAM = f"""WITH {CHANGES}
    SELECT customer_code, entry_date, {TOTALS} FROM gross GROUP BY ALL"""

REPORT_DIRECT_UPSERT_STREAM = f"WITH {CHANGES}, {STORED} {additive_upsert_sql('net')}"

REPORT_FANOUT_STREAM = f"""WITH {CHANGES},
    days AS (SELECT window_day, count(*) FILTER (defect IS NOT NULL OR incomplete) AS dead_letters
        FROM verdicts GROUP BY ALL)
    SELECT window_day, dead_letters, count(volume) AS ledger_entries,
        coalesce(sum(volume), 0)::BIGINT AS volume, coalesce(sum(revenue), 0) AS revenue
    FROM days LEFT JOIN net USING (window_day) GROUP BY ALL"""

DAILY_REPORT_CLOSED_WINDOWS_STREAM = f"""WITH {CHANGES}
    SELECT window_day, customer_code, entry_date, {TOTALS} FROM net
    WHERE epoch_us(window_day + 1) + 300000000 <= (SELECT max(epoch_us(msg_ts)) FROM net)
    GROUP BY ALL"""

BUSINESS_DAY_REPORT_STREAM = f"""WITH {CHANGES}
    SELECT {utc_day("msg_ts", 7)} AS business_day, customer_code, entry_date, {TOTALS}
    FROM net GROUP BY ALL"""

DAILY_REPORT_LATE_DROP_STREAM = f"""WITH {CHANGES},
    judged AS (SELECT msg_partition, msg_offset,
            max(epoch_us(msg_ts)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
                >= epoch_us(window_day + 1) + 300000000 AS late
        FROM envelopes)
    SELECT window_day, customer_code, entry_date, sum(if(late, 0, sign))::BIGINT AS volume,
        sum(if(late, 0, sign) * revenue) AS revenue,
        count(*) FILTER (late AND is_main) AS dropped_messages
    FROM images JOIN judged USING (msg_partition, msg_offset) WHERE NOT incomplete
    GROUP BY ALL HAVING bool_or(is_main OR NOT late)"""

DAILY_REPORT_LATE_CORRECTION_STREAM = f"""WITH {CHANGES}
    SELECT window_day, customer_code, entry_date, {TOTALS} FROM net GROUP BY ALL"""
