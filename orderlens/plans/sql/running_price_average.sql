-- Per distinct row: newest-first position (ties by the other columns, NULLs first), running mean
-- price over rows at least as new (RANGE frame), and the product's row count.
SELECT *,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST,
            customer_id NULLS FIRST, location NULLS FIRST, order_id NULLS FIRST, price NULLS FIRST,
            seller_id NULLS FIRST, status NULLS FIRST) AS INTEGER) AS desc_row_num_within_product,
       avg(price) OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_within_product,
       count(*) OVER (PARTITION BY product_id) AS salesAmount
FROM (SELECT DISTINCT * FROM order_rows)
