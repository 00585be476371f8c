-- The sales whose customer is known.
SELECT * FROM sales WHERE customer_id IS NOT NULL
