-- Rows of the stored trip table: trips picked up in the kept range, repeats included.
SELECT CAST(count(*) AS BIGINT) AS row_count
FROM taxi_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
