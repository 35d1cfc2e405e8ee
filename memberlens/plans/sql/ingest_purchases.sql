-- One row per purchase id, earliest delivery, with the parsed release date and its validity.
SELECT purchase_id, dt, user_id, item_id, payment_amount, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS release_dt,
       (release_date IS NULL OR CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END IS NOT NULL) AS release_date_ok, min(ingest_date) AS ingest_date
FROM purchase_daily WHERE purchase_id IS NOT NULL
GROUP BY purchase_id, dt, user_id, item_id, payment_amount, release_date
