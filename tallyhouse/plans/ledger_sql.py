"""DuckDB reference SQL for the ``ledger`` queries."""

from tallyhouse.plans.inputs_sql import (
    CHANGES,
    NOTES,
    STATEMENT_HEAD,
    STATEMENT_TAIL,
    STATEMENTS,
    STORED,
    TOTALS,
    additive_upsert_sql,
    utc_day,
)

SIGNED_CHANGE_LEDGER = f"""WITH {CHANGES}
    SELECT msg_partition, msg_offset, image, window_day, customer_code, entry_date,
        sign AS counter, sign * amount AS amount, sign * vat AS vat
    FROM images WHERE NOT incomplete"""

BUSINESS_DAY_REPORT_BACKFILL = f"""WITH {CHANGES}
    SELECT {utc_day("msg_ts", 7)} AS business_day, customer_code, entry_date, {TOTALS}
    FROM net GROUP BY ALL"""

UPDATE_INFLATION_AUDIT = f"""WITH {CHANGES}
    SELECT customer_code, count(*) FILTER (NOT is_main) AS updates,
        sum(if(is_main, sign * revenue, 0)) AS gross_revenue,
        sum(if(is_main, 0, revenue)) AS overstated, sum(sign * revenue) AS net_revenue
    FROM images GROUP BY ALL"""

REPORT_RESTATEMENTS = f"""WITH {CHANGES}
    SELECT entry_date, ({utc_day("msg_ts", 7)} - entry_date)::INT AS days_after,
        sum(volume)::BIGINT AS volume_change, sum(revenue) AS revenue_change,
        sum(sum(revenue)) OVER (PARTITION BY entry_date ORDER BY days_after) AS revenue_so_far
    FROM net GROUP BY entry_date, days_after"""

_ACTION = """CASE WHEN s.entry_date IS NULL THEN 'inserted'
    WHEN c.entry_date IS NULL THEN 'kept' ELSE 'updated' END AS action"""

REPORT_ADDITIVE_UPSERT = (
    f"WITH {CHANGES}, {STORED} {additive_upsert_sql('net', _ACTION)}"
)

STORED_REPORT_AUDIT = f"""WITH {NOTES}, {STORED},
    counted AS (SELECT customer_code, entry_date, count(*) AS volume, sum(amount - vat) AS revenue
        FROM reportable GROUP BY ALL)
    SELECT customer_code, entry_date,
        if(s.entry_date IS NULL, 0, s.volume) AS stored_volume,
        coalesce(c.volume, 0) AS counted_volume,
        if(s.entry_date IS NULL, 0, s.revenue) AS stored_revenue,
        coalesce(c.revenue, 0) AS counted_revenue
    FROM (FROM stored SEMI JOIN counted USING (entry_date)) s
    FULL JOIN counted c USING (customer_code, entry_date)
    WHERE stored_volume IS DISTINCT FROM counted_volume
        OR stored_revenue IS DISTINCT FROM counted_revenue"""

REPORT_REBUILD_FROM_SOURCE = f"""WITH {NOTES}, {STORED}
    SELECT *, false AS rebuilt FROM stored ANTI JOIN reportable USING (entry_date)
    UNION ALL
    SELECT customer_code, entry_date, count(*), sum(amount - vat), true
    FROM reportable GROUP BY customer_code, entry_date"""

REPORT_STATEMENT_EXPORT = rf"""WITH {STORED}
    SELECT customer_code, entry_date,
        printf($${STATEMENT_HEAD}'%s', '%s', %d, %s{STATEMENT_TAIL} $$,
            replace(customer_code, $$'$$, $$''$$), strftime(entry_date, '%Y-%m-%d'),
            volume, revenue::VARCHAR) AS statement
    FROM stored
    WHERE volume IS NOT NULL AND abs(revenue) < 100000000000000000000
        AND regexp_full_match(customer_code, '[^\r\n]{{0,36}}')
        AND year(entry_date) BETWEEN 1 AND 9999"""

STATEMENT_BACKLOG_COMPACTION = f"""WITH {STATEMENTS}
    SELECT customer_code, entry_date, {TOTALS},
        count(*) AS statements, count(DISTINCT file_name) AS files
    FROM statements GROUP BY ALL"""

STATEMENT_DEAD_LETTERS = f"""WITH {STATEMENTS}
    SELECT file_name, line_text, reason FROM checked_lines WHERE reason IS NOT NULL"""

TOP_CUSTOMERS_BY_DAY = f"""WITH {STORED}
    SELECT entry_date,
        row_number() OVER (PARTITION BY entry_date ORDER BY revenue DESC, customer_code)::INT
            AS place,
        customer_code, volume, revenue, sum(revenue) OVER (PARTITION BY entry_date) AS day_revenue
    FROM stored WHERE revenue IS NOT NULL QUALIFY place <= 10"""

CUSTOMER_MONTHLY_TOTALS = f"""WITH {STORED},
    months AS (
        SELECT customer_code, date_trunc('month', entry_date)::DATE AS month_start,
            count(*) AS days,
            count(*) FILTER (volume IS NULL OR revenue IS NULL) AS incomplete_days,
            sum(coalesce(volume, 0))::BIGINT AS volume, sum(coalesce(revenue, 0)) AS revenue
        FROM stored GROUP BY ALL)
    SELECT m.*, m.revenue - earlier.revenue AS revenue_change
    FROM months m LEFT JOIN months earlier ON earlier.customer_code = m.customer_code
        AND earlier.month_start + INTERVAL 1 MONTH = m.month_start"""
