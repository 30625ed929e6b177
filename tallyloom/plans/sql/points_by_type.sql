SELECT specific_type, coalesce(sum(point_change), 0)::BIGINT AS total_change
FROM point_ledger
WHERE create_date > TIMESTAMP '2018-10-11 00:00:00' AND specific_type IS NOT NULL
GROUP BY 1
