-- with: joined
WITH users AS (
    SELECT user_id, CAST((max(ts) - min(ts)) // 86400 AS INTEGER) AS days, max(ts) AS last_ts
    FROM joined WHERE ts >= epoch(TIMESTAMP '1971-01-01') GROUP BY user_id
),
spans AS (
    SELECT days, count(*) FILTER (last_ts < latest - 7776000) AS n_left, count(*) FILTER (last_ts >= latest - 7776000) AS n_active
    FROM users, (SELECT max(last_ts) AS latest FROM users) GROUP BY days
),
risk AS (
    SELECT *, CAST(sum(n_left + n_active) OVER (ORDER BY days DESC) AS BIGINT) AS n_at_risk FROM spans
)
SELECT days, n_at_risk, n_left, n_active, product(1 - n_left / n_at_risk) OVER (ORDER BY days) AS survival FROM risk
