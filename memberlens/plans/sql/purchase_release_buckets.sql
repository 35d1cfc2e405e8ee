-- Each purchase row with release age, same-month flag and bucket.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS rd FROM purchase_daily)
SELECT purchase_id, dt, item_id, date_diff('day', rd, dt)::BIGINT AS diff_release,
       CASE WHEN date_trunc('month', dt) = date_trunc('month', rd) THEN 'new_release' ELSE 'after_release' END AS release,
       CASE WHEN date_diff('day', rd, dt) >= 0 AND date_diff('day', rd, dt) < 7 THEN 'in_7days' WHEN date_diff('day', rd, dt) >= 7 AND date_diff('day', rd, dt) < 30 THEN 'in_30days' WHEN date_diff('day', rd, dt) >= 30 AND date_diff('day', rd, dt) < 60 THEN 'in_60days' WHEN date_diff('day', rd, dt) >= 60 THEN 'over_60days' ELSE 'else' END AS relese_period
FROM p
