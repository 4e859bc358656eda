-- Deliveries kept after dropping redeliveries of a correlation id within one hour.
WITH d AS (
    SELECT *, max(epoch_us(delivered_at)) OVER (PARTITION BY correlation_id ORDER BY delivery_seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_us
    FROM login_messages
)
SELECT delivery_seq, correlation_id, body, delivered_at FROM d
WHERE correlation_id IS NULL OR prev_us IS NULL OR epoch_us(delivered_at) - prev_us > 3600000000
