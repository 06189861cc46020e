WITH RECURSIVE links AS (
    SELECT t.customer_id AS one, o.customer_id AS other
    FROM support_tickets t JOIN shop_orders o USING (order_id)
    WHERE one <> other
        AND one IN (SELECT customer_id FROM customers) AND other IN (SELECT customer_id FROM customers)
), both_ways AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reached(origin, customer_id) AS (
    SELECT one, one FROM both_ways GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reached JOIN both_ways ON one = customer_id WHERE other > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
