-- Per child order (all dates): distinct items, in-stock items, all-green flag.
SELECT external_id AS child_order_id,
       CASE WHEN len(items) > 0 THEN len(list_distinct(list_transform(list_filter(items, lambda i: i.item_id IS NOT NULL), lambda i: i.item_id))) END AS total_items,
       CASE WHEN len(items) > 0 THEN len(list_distinct(list_transform(list_filter(items, lambda i: i.item_id IS NOT NULL AND i.productfulfilability = 'IN_STOCK'), lambda i: i.item_id))) END AS green_items,
       CASE WHEN
           CASE WHEN len(items) > 0 THEN len(list_distinct(list_transform(list_filter(items, lambda i: i.item_id IS NOT NULL AND i.productfulfilability = 'IN_STOCK'), lambda i: i.item_id))) END
         = CASE WHEN len(items) > 0 THEN len(list_distinct(list_transform(list_filter(items, lambda i: i.item_id IS NOT NULL), lambda i: i.item_id))) END
       THEN 1 ELSE 0 END AS all_green_flag
FROM child_orders
