SELECT
    (isodow(create_date) - 1)::INT AS weekday_no,
    strftime(create_date, '%a') AS weekday_name,
    nullif(count(*) FILTER (hour(create_date) = 0), 0) AS h00,
    nullif(count(*) FILTER (hour(create_date) = 1), 0) AS h01,
    nullif(count(*) FILTER (hour(create_date) = 2), 0) AS h02,
    nullif(count(*) FILTER (hour(create_date) = 3), 0) AS h03,
    nullif(count(*) FILTER (hour(create_date) = 4), 0) AS h04,
    nullif(count(*) FILTER (hour(create_date) = 5), 0) AS h05,
    nullif(count(*) FILTER (hour(create_date) = 6), 0) AS h06,
    nullif(count(*) FILTER (hour(create_date) = 7), 0) AS h07,
    nullif(count(*) FILTER (hour(create_date) = 8), 0) AS h08,
    nullif(count(*) FILTER (hour(create_date) = 9), 0) AS h09,
    nullif(count(*) FILTER (hour(create_date) = 10), 0) AS h10,
    nullif(count(*) FILTER (hour(create_date) = 11), 0) AS h11,
    nullif(count(*) FILTER (hour(create_date) = 12), 0) AS h12,
    nullif(count(*) FILTER (hour(create_date) = 13), 0) AS h13,
    nullif(count(*) FILTER (hour(create_date) = 14), 0) AS h14,
    nullif(count(*) FILTER (hour(create_date) = 15), 0) AS h15,
    nullif(count(*) FILTER (hour(create_date) = 16), 0) AS h16,
    nullif(count(*) FILTER (hour(create_date) = 17), 0) AS h17,
    nullif(count(*) FILTER (hour(create_date) = 18), 0) AS h18,
    nullif(count(*) FILTER (hour(create_date) = 19), 0) AS h19,
    nullif(count(*) FILTER (hour(create_date) = 20), 0) AS h20,
    nullif(count(*) FILTER (hour(create_date) = 21), 0) AS h21,
    nullif(count(*) FILTER (hour(create_date) = 22), 0) AS h22,
    nullif(count(*) FILTER (hour(create_date) = 23), 0) AS h23
FROM point_ledger
WHERE create_date IS NOT NULL
GROUP BY 1, 2
