SELECT settle_date, merchant_name, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM payouts
WHERE settle_date BETWEEN DATE '2019-02-01' AND DATE '2019-02-28'
    AND pay_status IN ('success', 'no_need')
    AND merchant_name IS NOT NULL
GROUP BY 1, 2
