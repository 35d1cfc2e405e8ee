-- Spend rows with a user and an amount.
SELECT dt, user_id, spend, spend_coin, ingest_date FROM spend_daily WHERE user_id IS NOT NULL AND spend IS NOT NULL
