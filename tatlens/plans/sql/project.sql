-- Order-level fact columns of every recent order row.
SELECT order_id, external_order_id AS wh_order_id, mercury_client, order_status,
       coalesce(thea_city_name, supplier_city_name) AS supplier_city_name, flash_asset_name AS asset_name,
       delivery_pincode AS destination_pincode, speinter_name AS sprinter_name,
       CAST(hour(order_placed_at) AS INTEGER) AS order_placed_hour,
       CASE WHEN is_jit = 1 THEN 1 ELSE 0 END AS jit_flag, CAST(order_placed_at AS DATE) AS dt
FROM order_facts WHERE dt >= DATE '2024-01-01'
