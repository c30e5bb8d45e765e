-- Each zone's daily trips beside the mean of the same weekday in the four weeks before.
WITH counts AS (
  SELECT pickup_location_id AS zone, CAST(pickup_datetime AS DATE) AS day, count(*) AS n FROM taxi_trips
  WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01' AND TIMESTAMP '2022-12-31' GROUP BY ALL
), grid AS (
  SELECT zone, CAST(unnest(generate_series(DATE '2022-01-29', DATE '2023-01-06', INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT DISTINCT zone FROM counts)
), both_counts AS (
  SELECT g.zone, g.day, (SELECT coalesce(sum(n), 0) / 4 FROM counts c WHERE c.zone = g.zone AND g.day - c.day IN (7, 14, 21, 28)) AS forecast,
         CASE WHEN g.day < DATE '2022-12-31' THEN coalesce(c.n, 0) END AS actual
  FROM grid g LEFT JOIN counts c ON c.zone = g.zone AND c.day = g.day
)
SELECT zone AS pickup_location_id, day AS trip_date, forecast AS forecast_trips, actual AS actual_trips, abs(actual - forecast) AS absolute_error FROM both_counts
