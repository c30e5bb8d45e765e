-- The fare model's rows labelled with card payment (payment type text '1').
SELECT CAST(CASE WHEN CAST(payment_type AS VARCHAR) = '1' THEN 1 ELSE 0 END AS INTEGER) AS is_credit_card,
       total_amount, trip_distance, pickup_location_id,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       month(pickup_datetime) = 11 AS is_eval
FROM taxi_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 00:00:00'
  AND total_amount BETWEEN 1 AND 300 AND trip_distance > 0
  AND month(pickup_datetime) IN (9, 10, 11)
