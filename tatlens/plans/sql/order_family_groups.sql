-- Connected components of orders linked by shared parent orders or shared child rollup keys.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT order_id FROM order_facts WHERE order_id IS NOT NULL
), edges AS (
    SELECT DISTINCT e.order_id, e.hub
    FROM (
        SELECT order_id, 'P:' || parent_order_id AS hub FROM order_facts WHERE parent_order_id IS NOT NULL
        UNION ALL
        SELECT external_id, 'L:' || CAST(link_id AS VARCHAR) FROM child_orders WHERE link_id IS NOT NULL
    ) e JOIN nodes n ON n.order_id = e.order_id
), pairs AS (
    SELECT DISTINCT a.order_id AS src, b.order_id AS dst FROM edges a JOIN edges b ON a.hub = b.hub
), reach(src, dst) AS (
    SELECT order_id, order_id FROM nodes
    UNION
    SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
)
SELECT src AS order_id, MIN(dst) AS group_id, COUNT(DISTINCT dst) AS group_size
FROM reach GROUP BY 1
