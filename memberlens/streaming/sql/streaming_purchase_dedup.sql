-- One row per purchase id with its earliest delivery day.
SELECT purchase_id, dt, user_id, item_id, payment_amount, release_date, min(ingest_date) AS ingest_date
FROM purchase_daily WHERE purchase_id IS NOT NULL
GROUP BY purchase_id, dt, user_id, item_id, payment_amount, release_date
