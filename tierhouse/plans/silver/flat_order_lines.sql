WITH orders AS (
    SELECT try_cast(object ->> 'order_id' AS BIGINT) AS order_id, object
    FROM file_lines
    WHERE starts_with(file_path, 'landing/purchase_orders/') AND json_type(object, 'order_id') LIKE '%BIGINT'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
), lines AS (
    SELECT order_id, unnest(elements) AS line, generate_subscripts(elements, 1) AS place
    FROM (SELECT order_id, json_extract(object, '$.lines[*]') AS elements FROM orders))
SELECT order_id, coalesce(place, 0)::INT AS line_no,
       try_strptime(object ->> 'ordered_at', '%Y-%m-%d %H:%M:%S') AS ordered_at,
       object ->> '$.supplier.name' AS supplier_name, object ->> '$.supplier.country' AS supplier_country,
       line ->> 'sku' AS sku, try_cast(line ->> 'quantity' AS BIGINT) AS quantity,
       try_cast(line ->> 'unit_price' AS DECIMAL(18, 2)) AS unit_price,
       (quantity * unit_price)::DECIMAL(38, 2) AS line_amount
FROM orders LEFT JOIN lines USING (order_id)
