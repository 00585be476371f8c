WITH dated AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS changed_on FROM message_states
),
calendar AS (
    SELECT unnest(generate_series(min(changed_on), max(changed_on), INTERVAL 1 DAY))::DATE AS snapshot_date FROM dated
),
standings AS (
    SELECT snapshot_date, state, amount
    FROM calendar JOIN dated ON changed_on <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, order_id ORDER BY changed_at DESC, message_id DESC) = 1
)
SELECT snapshot_date, state, count(*) AS order_count, sum(abs(coalesce(amount, 0)::BIGINT))::BIGINT AS total_amount
FROM standings
WHERE state <> 'deleted'
GROUP BY ALL
