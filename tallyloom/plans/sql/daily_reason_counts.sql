WITH daily AS (
    SELECT create_date::DATE AS entry_date, split_part(short_describe, ':', 1) AS reason, count(*) AS entry_count
    FROM point_ledger
    WHERE create_date IS NOT NULL AND short_describe IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    sum(entry_count) OVER (PARTITION BY date_trunc('month', entry_date), reason)::BIGINT AS month_count,
    sum(entry_count) OVER (PARTITION BY entry_date ORDER BY reason)::BIGINT AS stacked_count
FROM daily
