SELECT order_item_id, order_id, product_id, unit_price, least(greatest(unit_price, lowest), highest) AS catalogue_price,
       unit_price::DOUBLE / catalogue_price AS price_ratio
FROM stg_lines
JOIN (SELECT product_id, min(unit_price) AS lowest, max(unit_price) AS highest
      FROM stg_products WHERE unit_price > 0 GROUP BY ALL) USING (product_id)
WHERE unit_price > 0 AND NOT (unit_price * 5 > lowest AND unit_price < highest * 5)
