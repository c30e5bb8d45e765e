-- Pairs of a passenger's flights that overlap in time.
WITH flights AS (
  SELECT DISTINCT record_id, passenger_sk, departure_ts, arrival_ts FROM {flights_star_load}
  WHERE arrival_ts > departure_ts AND coalesce(status, '') <> 'CANCELLED'
)
SELECT a.record_id, b.record_id AS other_record_id, p.passenger_id, greatest(a.departure_ts, b.departure_ts) AS overlap_start,
       datediff('minute', greatest(a.departure_ts, b.departure_ts), least(a.arrival_ts, b.arrival_ts)) AS overlap_min
FROM flights a JOIN flights b ON a.passenger_sk = b.passenger_sk AND a.record_id < b.record_id AND a.departure_ts < b.arrival_ts AND b.departure_ts < a.arrival_ts
JOIN {passenger_dimension} p ON p.passenger_sk = a.passenger_sk
