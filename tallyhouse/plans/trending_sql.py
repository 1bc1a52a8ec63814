"""DuckDB SQL equivalents of the ``trending`` queries."""

from tallyhouse.plans.inputs_sql import PRODUCT_CHANGES, RECORDS

_WISH_USER_PRODUCT_JOIN = (
    "wishes w JOIN users u ON u.id = w.user_id JOIN products p ON p.id = w.product_id"
)
_KNOWN_USER_WISHES = "(SELECT * FROM wishes WHERE user_id IN (SELECT id FROM users))"
_LATEST_PRODUCTS = """(SELECT id, name, quantity FROM products QUALIFY
    row_number() OVER (PARTITION BY id ORDER BY file_ts DESC, quantity DESC, name DESC) = 1)"""

PRODUCT_TRENDING_REPORT = f"""WITH {RECORDS}
    SELECT p.id, first(p.name ORDER BY p.quantity DESC, p.name DESC) AS name,
        max(p.quantity) AS quantity, count(*) AS total_wished
    FROM {_WISH_USER_PRODUCT_JOIN} GROUP BY p.id"""

PRODUCT_TRENDING_STREAM = f"""WITH {RECORDS}
    SELECT p.id, count(*) AS total_wished FROM {_WISH_USER_PRODUCT_JOIN} GROUP BY p.id"""

USER_WISH_JOIN = f"""WITH {RECORDS}
    SELECT user_id, name AS user_name, age, product_id FROM wishes JOIN users ON id = user_id"""

PRODUCT_DEMAND_OVER_STOCK = f"""WITH {RECORDS}
    SELECT id, quantity, count(DISTINCT user_id) AS wishers, wishers - quantity AS shortfall
    FROM {_KNOWN_USER_WISHES} JOIN {_LATEST_PRODUCTS} ON id = product_id
    GROUP BY id, quantity HAVING wishers > quantity"""

TRENDING_BY_AGE_BAND = f"""WITH {RECORDS},
    bands AS (SELECT id AS user_id,
            first(age ORDER BY file_ts DESC, age DESC) // 10 * 10 AS age_band
        FROM users GROUP BY id)
    SELECT age_band,
        row_number() OVER (PARTITION BY age_band ORDER BY count(*) DESC, product_id)::INT AS place,
        product_id, count(*) AS total_wished
    FROM wishes JOIN bands USING (user_id) WHERE product_id IN (SELECT id FROM products)
    GROUP BY age_band, product_id QUALIFY place <= 10"""

TRENDING_WEEK_OVER_WEEK = f"""WITH {RECORDS},
    weekly AS (SELECT product_id, date_trunc('week', wish_day)::DATE AS week_start, count(*) AS n
        FROM wishes GROUP BY ALL),
    shifted AS (SELECT product_id, week_start + 7 AS week_start, n FROM weekly)
    SELECT product_id, week_start, coalesce(weekly.n, 0) AS wishes,
        coalesce(shifted.n, 0) AS previous_wishes, wishes - previous_wishes AS growth
    FROM weekly FULL JOIN shifted USING (product_id, week_start)
    WHERE week_start <= (SELECT max(week_start) FROM weekly)"""

TRENDING_SLIDING_WEEK_STREAM = f"""WITH {RECORDS},
    windowed AS (SELECT wish_day - unnest(range(7))::INT AS window_start, product_id FROM wishes)
    SELECT window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT
            AS place,
        product_id, count(*) AS wishes
    FROM windowed GROUP BY window_start, product_id QUALIFY place <= 20"""

PRODUCT_CHANGES_DECODED = f"""WITH {PRODUCT_CHANGES}
    SELECT msg_partition, msg_offset, kind, product_id,
        before_name, before_quantity, after_name, after_quantity
    FROM product_changes"""

_LIVE_CATALOG = f"""{RECORDS}, {PRODUCT_CHANGES},
    live AS (
        SELECT * FROM {_LATEST_PRODUCTS} WHERE id NOT IN (SELECT product_id FROM product_log)
        UNION ALL
        SELECT product_id, after_name, after_quantity FROM product_log
        QUALIFY lsn = max(lsn) OVER (PARTITION BY product_id) AND kind <> 'delete')"""

PRODUCT_CATALOG_STREAM = f"WITH {_LIVE_CATALOG} SELECT * FROM live"

TRENDING_WITH_LIVE_CATALOG = f"""WITH {_LIVE_CATALOG}
    SELECT id, name, quantity, count(*) AS total_wished
    FROM {_KNOWN_USER_WISHES} JOIN live ON id = product_id GROUP BY ALL"""

PRODUCT_STOCKOUT_PERIODS = f"""WITH {PRODUCT_CHANGES},
    turns AS (SELECT product_id, lsn, try(epoch_ms(committed_ms)) AS committed_at,
            CASE WHEN kind = 'delete' THEN 'delisted' WHEN after_quantity > 0 THEN 'in_stock'
                WHEN after_quantity <= 0 THEN 'sold_out' ELSE 'stock_unknown' END AS state
        FROM product_log
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY lsn))
    SELECT product_id, lsn, committed_at AS sold_out_at, lead(committed_at) OVER by_lsn AS ended_at,
        lead(state) OVER by_lsn AS next_state
    FROM turns WINDOW by_lsn AS (PARTITION BY product_id ORDER BY lsn) QUALIFY state = 'sold_out'
    """

WISHES_WHILE_SOLD_OUT = f"""WITH {RECORDS}, {PRODUCT_CHANGES},
    found AS (SELECT product_id, (
            SELECT CASE WHEN kind = 'delete' THEN 'delisted' WHEN after_quantity > 0 THEN 'in_stock'
                WHEN after_quantity <= 0 THEN 'sold_out' END
            FROM product_log c
            WHERE c.product_id = w.product_id AND committed_ms <= epoch_us(file_ts) // 1000
            ORDER BY lsn DESC LIMIT 1) AS state
        FROM wishes w)
    SELECT product_id, count(*) FILTER (state = 'in_stock') AS in_stock,
        count(*) FILTER (state = 'sold_out') AS sold_out,
        count(*) FILTER (state = 'delisted') AS delisted,
        count(*) FILTER (state IS NULL) AS stock_unknown
    FROM found GROUP BY ALL"""

RESTOCK_ALERTS_STREAM = f"""WITH {RECORDS}, {PRODUCT_CHANGES},
    timed AS (FROM product_log WHERE committed_ms IS NOT NULL),
    found AS (SELECT *, (SELECT max(lsn) FROM timed c
            WHERE c.product_id = w.product_id AND committed_ms <= epoch_us(file_ts) // 1000) AS lsn
        FROM wishes w),
    waiting AS (SELECT user_id, product_id, file_ts, (SELECT min(r.lsn) FROM timed r
            WHERE r.product_id = f.product_id AND r.lsn > f.lsn AND r.after_quantity > 0) AS lsn
        FROM found f JOIN timed USING (product_id, lsn) WHERE after_quantity <= 0)
    SELECT user_id, product_id, lsn AS restock_lsn, epoch_ms(committed_ms) AS restocked_at,
        after_quantity AS quantity, count(*) AS wishes, min(file_ts) AS first_wished_at
    FROM waiting JOIN timed USING (product_id, lsn) GROUP BY ALL"""
