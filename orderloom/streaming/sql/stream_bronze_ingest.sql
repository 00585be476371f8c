SELECT DISTINCT *, make_timestamp(epoch_us(received_at))::DATE AS received_date FROM order_feed
