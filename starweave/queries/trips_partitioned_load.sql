-- Every kept trip with its pickup day.
SELECT *, CAST(pickup_datetime AS DATE) AS pickup_day
FROM taxi_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
