-- Ten accounts with the most action rows per day.
WITH u AS (
    SELECT dt, user_id, count(*) AS row_count, coalesce(sum(action_count), 0)::BIGINT AS actions
    FROM action_daily WHERE user_id IS NOT NULL GROUP BY dt, user_id
),
d AS (SELECT dt, count(*) AS n FROM action_daily GROUP BY dt),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY row_count DESC, user_id ASC) AS account_rank FROM u)
SELECT r.dt, r.account_rank::INTEGER AS account_rank, r.user_id, r.row_count, r.actions, (r.row_count / d.n)::DOUBLE AS share
FROM r JOIN d ON r.dt = d.dt WHERE r.account_rank <= 10
