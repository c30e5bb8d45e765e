-- Departures and arrivals of every airport by departure month, with its delay, load and rank.
WITH flights AS (SELECT * FROM {flights_star_load}),
movements AS (
  SELECT origin_airport_sk AS airport_sk, 1 AS departs, departure_ts, delay_min FROM flights
  UNION ALL SELECT destination_airport_sk, 0, departure_ts, delay_min FROM flights
), months AS (
  SELECT airport_code, CAST(year(departure_ts) AS INTEGER) AS year, CAST(month(departure_ts) AS INTEGER) AS month, CAST(sum(departs) AS BIGINT) AS departures,
         CAST(sum(1 - departs) AS BIGINT) AS arrivals, count(*) AS movements, avg(delay_min) AS avg_delay
  FROM movements JOIN {airport_dimension} USING (airport_sk) GROUP BY ALL
)
SELECT *, CASE WHEN avg_delay <= 15 THEN 1 WHEN avg_delay <= 30 THEN 2 ELSE 3 END AS band,
       movements / avg(movements) OVER (PARTITION BY airport_code) AS load_index,
       CAST(row_number() OVER (PARTITION BY airport_code ORDER BY movements DESC, year, month) AS INTEGER) AS busy_rank
FROM months
