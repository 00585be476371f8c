WITH priced AS (
    SELECT order_id, product_name, quantity, amount, amount / quantity AS unit_price
    FROM order_history
    WHERE product_name IS NOT NULL AND amount > 0 AND quantity > 0
),
medians AS (
    SELECT product_name, amount::HUGEINT AS median_amount, quantity::HUGEINT AS median_quantity
    FROM priced
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY (amount::HUGEINT << 64) // quantity)
        = (count(*) OVER (PARTITION BY product_name) + 1) // 2
)
SELECT priced.*, median_amount / median_quantity AS median_unit_price,
    if(amount * median_quantity > median_amount * quantity, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_name)
WHERE amount * median_quantity > 10 * median_amount * quantity
    OR 10 * median_quantity * amount < median_amount * quantity
