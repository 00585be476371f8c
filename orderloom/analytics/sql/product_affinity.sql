SELECT a.product_name AS product_a, b.product_name AS product_b,
    a.buyers AS customers_a, b.buyers AS customers_b,
    count(*) AS customers_both,
    count(*) / a.buyers AS confidence,
    a.baskets * count(*) / (a.buyers * b.buyers) AS lift
FROM basket_items a
JOIN basket_items b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.buyers, b.buyers, a.baskets
HAVING count(*) >= 3
