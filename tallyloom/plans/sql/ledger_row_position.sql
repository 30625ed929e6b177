SELECT entry_id, create_date, row_number() OVER (ORDER BY create_date NULLS LAST, entry_id) - 1 AS row_position
FROM point_ledger
