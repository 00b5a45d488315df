-- Every order-spine row.
SELECT * FROM order_facts
