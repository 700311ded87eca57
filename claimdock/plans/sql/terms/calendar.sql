-- Every valid date, with its text.
SELECT range::DATE AS day, strftime(range, '%Y%m%d') AS day_text
FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY)
