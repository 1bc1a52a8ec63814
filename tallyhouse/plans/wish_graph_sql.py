"""DuckDB SQL equivalents of the ``wish_graph`` queries."""

from tallyhouse.plans.inputs_sql import RECORDS

# Every edge in both directions. User IDs are negated to distinguish them from product IDs.
_DIRECTED_EDGES = """arcs AS MATERIALIZED (SELECT -user_id AS node, product_id AS neighbour FROM links
    UNION ALL SELECT product_id, -user_id FROM links)"""

PRODUCTS_WISHED_TOGETHER = f"""WITH {RECORDS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS wishers FROM links)
    SELECT a.product_id,
        row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
            AS place,
        b.product_id AS other_id, count(*) AS shared_users,
        count(*) * (SELECT count(DISTINCT user_id) FROM links) / (a.wishers * b.wishers) AS lift
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.wishers, b.wishers
    HAVING count(*) >= 2 QUALIFY place <= 5"""

SIMILAR_WISHLISTS_APPROX = f"""WITH {RECORDS},
    lists AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM links QUALIFY size >= 5)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM lists a JOIN lists b ON a.product_id = b.product_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size
    HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))"""

WISH_GRAPH_COMPONENTS = f"""WITH RECURSIVE {RECORDS}, {_DIRECTED_EDGES},
    least_reached (node, component_id) USING KEY (node) AS (
        SELECT node, min(greatest(node, neighbour)) FROM arcs GROUP BY node
        UNION ALL
        SELECT a.neighbour, min(l.component_id)
        FROM least_reached l JOIN arcs a USING (node)
        JOIN recurring.least_reached known ON known.node = a.neighbour
        WHERE l.component_id < known.component_id GROUP BY a.neighbour)
    SELECT if(node < 0, 'user', 'product') AS node_type, abs(node) AS node_id, component_id,
        count(*) OVER (PARTITION BY component_id) AS component_size
    FROM least_reached"""

PRODUCT_WALK_RANK = f"""WITH RECURSIVE {RECORDS}, {_DIRECTED_EDGES},
    scores AS (
        SELECT 0 AS step, node, count(*) AS degree, 1::DOUBLE AS score FROM arcs GROUP BY node
        UNION ALL
        SELECT step + 1, neighbour, count(*), 0.15 + 0.85 * sum(score / degree)
        FROM scores JOIN arcs USING (node) WHERE step < 20 GROUP BY step, neighbour)
    SELECT node AS product_id, degree AS wishers, score FROM scores WHERE step = 20 AND node > 0"""
