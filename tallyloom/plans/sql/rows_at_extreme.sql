WITH spenders AS (
    SELECT shopper_id, job_title, yearly_spend FROM shoppers WHERE isfinite(yearly_spend)
)
SELECT 'max' AS extreme, * FROM spenders WHERE yearly_spend = (SELECT max(yearly_spend) FROM spenders)
UNION ALL
SELECT 'min', * FROM spenders WHERE yearly_spend = (SELECT min(yearly_spend) FROM spenders)
