-- Every day of the default reporting period.
SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS report_date
