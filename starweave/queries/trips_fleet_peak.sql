-- The most trips under way at one instant of each day; only midnight and pickups can begin a peak.
WITH trips AS (
  SELECT pickup_datetime AS a, dropoff_datetime AS b FROM (SELECT DISTINCT * FROM taxi_trips)
  WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2022-12-31' AND dropoff_datetime > pickup_datetime
), days AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2022-12-30', INTERVAL 1 DAY)) AS DATE) AS day),
instants AS (SELECT day, CAST(day AS TIMESTAMP) AS instant FROM days UNION SELECT CAST(a AS DATE), a FROM trips WHERE a < TIMESTAMP '2022-12-31'),
under_way AS (SELECT day, instant, count(a) AS n FROM instants LEFT JOIN trips ON a <= instant AND instant < b GROUP BY ALL),
hours AS (
  SELECT day, sum(epoch_us(least(b, day + INTERVAL 1 DAY)) - epoch_us(greatest(a, CAST(day AS TIMESTAMP)))) / 3.6e9 AS busy_hours
  FROM days JOIN trips ON a < day + INTERVAL 1 DAY AND b > CAST(day AS TIMESTAMP) GROUP BY day
)
SELECT day AS trip_date, max(n) AS peak_trips, CASE WHEN max(n) > 0 THEN arg_min(instant, (-n, instant)) END AS peak_start, coalesce(any_value(busy_hours), 0) AS busy_hours
FROM under_way LEFT JOIN hours USING (day) GROUP BY day
