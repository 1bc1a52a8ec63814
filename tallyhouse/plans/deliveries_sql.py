"""DuckDB reference SQL for the ``deliveries`` queries."""

from tallyhouse.plans.inputs_sql import RECORDS

USERS_VALIDATED = f"WITH {RECORDS} SELECT id, name, age FROM users"

PRODUCTS_VALIDATED = f"WITH {RECORDS} SELECT id, name, quantity FROM products"

WISHES_VALIDATED = f"WITH {RECORDS} SELECT wish_day, user_id, product_id FROM wishes"

CSV_DEAD_LETTERS = f"""WITH {RECORDS}
    SELECT source, file_name, line_text, reason FROM checked WHERE reason IS NOT NULL"""

CSV_FILE_QUALITY = f"""WITH {RECORDS}
    SELECT source, file_name, count(*) AS total_lines,
        count(*) - count(reason) AS valid_lines, count(reason) AS rejected_lines,
        valid_lines - count(DISTINCT (first_number, second_number,
            if(source = 'wishes', '', parts[2]))) FILTER (reason IS NULL) AS repeated_lines
    FROM checked GROUP BY source, file_name"""

ORPHAN_WISHES = f"""WITH {RECORDS},
    marked AS (SELECT *, user_id NOT IN (SELECT id FROM users) AS no_user,
            product_id NOT IN (SELECT id FROM products) AS no_product
        FROM wishes)
    SELECT user_id, product_id,
        if(no_user, if(no_product, 'both', 'user'), 'product') AS missing, count(*) AS wishes
    FROM marked WHERE no_user OR no_product GROUP BY ALL"""

DUPLICATE_ID_AUDIT = f"""WITH {RECORDS},
    repeated AS (SELECT source, first_number AS id, count(*) AS copies,
            count(DISTINCT (parts[2], second_number)) AS versions
        FROM checked WHERE source <> 'wishes' AND reason IS NULL GROUP BY ALL HAVING count(*) > 1)
    SELECT *, if(source = 'users', (SELECT count(*) FROM wishes WHERE user_id = id),
        (SELECT count(*) FROM wishes WHERE product_id = id)) AS wishes
    FROM repeated"""

USERS_LATEST_UPSERT = f"""WITH {RECORDS}
    SELECT id, name, age, min(file_ts) OVER (PARTITION BY id) AS first_seen, file_ts AS last_seen
    FROM users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_ts DESC, age DESC, name DESC) = 1"""
