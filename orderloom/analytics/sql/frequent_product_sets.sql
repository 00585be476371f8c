-- Level by level: each holder of a frequent set extends it by a later product of their basket.
WITH RECURSIVE holders AS (
    SELECT [product_name] AS products, customer_id, baskets
    FROM basket_items
    WHERE buyers >= 10 AND buyers * 100 >= baskets
    UNION ALL
    SELECT list_append(products, product_name), holders.customer_id, holders.baskets
    FROM holders
    JOIN basket_items ON basket_items.customer_id = holders.customer_id AND product_name > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_name) * 100 >= greatest(1000, holders.baskets)
)
SELECT products, len(products)::INT AS set_size, count(*) AS customer_count, count(*) / baskets AS support
FROM holders
GROUP BY products, baskets
