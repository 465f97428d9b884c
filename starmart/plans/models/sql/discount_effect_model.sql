WITH observations AS (
    SELECT category_id, discount_amount::DOUBLE / gross::DOUBLE AS x, quantity AS y
    FROM completed_lines l JOIN stg_products USING (product_id)
    WHERE quantity > 0 AND l.unit_price > 0 AND discount_amount BETWEEN 0 AND gross
)
SELECT category_id, count(*) AS line_count,
       if(var_pop(x) >= 1e-12, regr_slope(y, x), NULL) AS slope,
       if(var_pop(x) >= 1e-12, regr_intercept(y, x), NULL) AS intercept,
       if(var_pop(x) >= 1e-12 AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM observations
GROUP BY category_id
