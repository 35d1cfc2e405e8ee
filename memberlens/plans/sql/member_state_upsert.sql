-- Each account's latest snapshot day, its best row and whether any row that day is a membership.
WITH p AS (
    SELECT user_id, dt, CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS r, CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS w,
           coalesce(CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END > CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END
                    OR dt = CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END, false) AS mem
    FROM member_status_daily WHERE user_id IS NOT NULL
),
last AS (SELECT user_id, max(dt) AS last_dt FROM p GROUP BY user_id),
rows AS (SELECT p.* FROM p JOIN last ON p.user_id = last.user_id AND p.dt = last.last_dt),
best AS (
    SELECT user_id, dt, r, w FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY r DESC NULLS LAST, w DESC NULLS LAST) AS rn FROM rows
    ) WHERE rn = 1
)
SELECT best.user_id, best.dt AS last_dt, best.r AS register_dt, best.w AS withdraw_dt,
       (SELECT bool_or(mem) FROM rows WHERE rows.user_id = best.user_id) AS is_member
FROM best
