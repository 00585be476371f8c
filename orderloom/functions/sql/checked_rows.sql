-- The rows of the export and the feed, each with its four checks and its cleansed form.
WITH arrived AS (
    SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM raw_orders
),
checked AS (
    SELECT arrived.*,
        ordered.parsed_date AS ordered_on,
        delivered.iso AS delivered_on,
        ordered.iso IS NOT NULL AS has_iso_date,
        order_id IS NOT NULL AS has_id,
        ordered.parsed_date IS NOT NULL AS has_date,
        coalesce(email LIKE '%@%', false) AS has_email,
        coalesce(len(regexp_extract_all(phone, '[0-9]')) = 12, false) AS has_phone,
        [
            coalesce(array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(label), ' ')], ' '), 'Unknown')
            FOR label IN [status, trim(city, ' '), trim(payment_method, ' ')]
        ] AS labels
    FROM arrived
    LEFT JOIN date_readings ordered ON ordered.date_text = order_date
    LEFT JOIN date_readings delivered ON delivered.date_text = delivery_date
)
SELECT * EXCLUDE (labels),
    has_id AND has_date AND has_email AND has_phone AS is_admitted,
    {
        order_id: order_id,
        customer_id: customer_id,
        order_date: ordered_on,
        product_name: product_name,
        quantity: greatest(quantity, 1),
        amount: least(abs(coalesce(amount, 0)::BIGINT), 2147483647)::INT,
        status: labels[1],
        city: labels[2],
        payment_method: labels[3],
        is_refund: coalesce(amount < 0, false),
        is_valid_phone: true,
        email: lower(trim(email, ' ')),
        phone: phone,
        delivery_date: coalesce(delivered_on, ordered_on),
        delivery_before_order: coalesce(delivered_on < ordered_on, false)
    } AS clean
FROM checked
