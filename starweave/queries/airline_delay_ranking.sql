-- Airlines ranked by mean delay, worst first.
WITH clean AS (
  SELECT CAST(record_id AS BIGINT) AS record_id,
         upper(CASE WHEN lower(regexp_replace(airline_code, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(airline_code, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS airline_code, CASE WHEN lower(regexp_replace(airline_name, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(airline_name, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END AS airline_name,
         upper(CASE WHEN lower(regexp_replace(flight_number, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(flight_number, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS flight_number, upper(CASE WHEN lower(regexp_replace(origin_airport, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(origin_airport, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS origin_airport,
         upper(CASE WHEN lower(regexp_replace(destination_airport, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(destination_airport, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS destination_airport,
         coalesce(CASE WHEN regexp_matches(CASE WHEN lower(regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') THEN try_strptime(CASE WHEN lower(regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_matches(CASE WHEN lower(regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2} [AaPp][Mm]$') THEN try_strptime(upper(CASE WHEN lower(regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(departure_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END), '%m-%d-%Y %I:%M %p') END) AS departure_ts, coalesce(CASE WHEN regexp_matches(CASE WHEN lower(regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') THEN try_strptime(CASE WHEN lower(regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '%d/%m/%Y %H:%M') END, CASE WHEN regexp_matches(CASE WHEN lower(regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2} [AaPp][Mm]$') THEN try_strptime(upper(CASE WHEN lower(regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(arrival_datetime, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END), '%m-%d-%Y %I:%M %p') END) AS arrival_ts,
         CAST(coalesce(duration_min, 0) AS INTEGER) AS duration_min, CAST(coalesce(delay_min, 0) AS INTEGER) AS delay_min,
         upper(CASE WHEN lower(regexp_replace(aircraft_type, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(aircraft_type, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS aircraft_type, upper(CASE WHEN lower(regexp_replace(cabin_class, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(cabin_class, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS cabin_class,
         upper(CASE WHEN lower(regexp_replace(seat, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(seat, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS seat, CASE WHEN lower(regexp_replace(passenger_id, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(passenger_id, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END AS passenger_id,
         CASE WHEN upper(CASE WHEN lower(regexp_replace(passenger_gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(passenger_gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) = 'M' THEN 'MASCULINO' WHEN upper(CASE WHEN lower(regexp_replace(passenger_gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(passenger_gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) = 'F' THEN 'FEMENINO' ELSE upper(CASE WHEN lower(regexp_replace(passenger_gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(passenger_gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) END AS passenger_gender,
         CAST(trunc(coalesce(CAST(passenger_age AS DOUBLE), (SELECT avg(passenger_age) FROM flight_records))) AS INTEGER) AS passenger_age,
         upper(CASE WHEN lower(regexp_replace(passenger_nationality, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(passenger_nationality, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS passenger_nationality,
         upper(CASE WHEN lower(regexp_replace(sales_channel, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(sales_channel, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS sales_channel, upper(CASE WHEN lower(regexp_replace(payment_method, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(payment_method, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS payment_method,
         CASE WHEN regexp_matches(replace(regexp_replace(CASE WHEN lower(regexp_replace(ticket_price, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(ticket_price, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(regexp_replace(CASE WHEN lower(regexp_replace(ticket_price, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(ticket_price, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS ticket_price,
         TRY_CAST(ticket_price_usd_est AS DECIMAL(10, 2)) AS ticket_price_usd_est,
         CAST(coalesce(bags_total, 0) AS INTEGER) AS bags_total, CAST(coalesce(bags_checked, 0) AS INTEGER) AS bags_checked,
         upper(CASE WHEN lower(regexp_replace(status, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL ELSE regexp_replace(status, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') END) AS status,
         ticket_price_usd_est AS usd_raw
  FROM flight_records
),
tagged AS (
  SELECT *, CASE WHEN departure_ts IS NULL THEN 'bad_date'
                 WHEN airline_code IS NULL OR passenger_id IS NULL OR origin_airport IS NULL OR destination_airport IS NULL THEN 'missing_field'
                 WHEN coalesce(length(airline_code) > 10, false) OR coalesce(length(origin_airport) > 10, false) OR coalesce(length(destination_airport) > 10, false) OR coalesce(length(passenger_id) > 50, false) OR coalesce(length(airline_name) > 100, false) OR coalesce(length(passenger_gender) > 15, false) OR coalesce(length(passenger_nationality) > 5, false) OR coalesce(length(flight_number) > 20, false) OR coalesce(length(aircraft_type) > 20, false) OR coalesce(length(status) > 20, false) OR coalesce(length(seat) > 10, false) OR coalesce(length(cabin_class) > 30, false) OR coalesce(length(sales_channel) > 30, false) OR coalesce(length(payment_method) > 30, false) THEN 'insert_error' END AS skip_reason,
         CASE WHEN length(airline_code) > 10 THEN 'airline_code' WHEN length(origin_airport) > 10 THEN 'origin_airport' WHEN length(destination_airport) > 10 THEN 'destination_airport' WHEN length(passenger_id) > 50 THEN 'passenger_id' WHEN length(airline_name) > 100 THEN 'airline_name' WHEN length(passenger_gender) > 15 THEN 'passenger_gender' WHEN length(passenger_nationality) > 5 THEN 'passenger_nationality' WHEN length(flight_number) > 20 THEN 'flight_number' WHEN length(aircraft_type) > 20 THEN 'aircraft_type' WHEN length(status) > 20 THEN 'status' WHEN length(seat) > 10 THEN 'seat' WHEN length(cabin_class) > 30 THEN 'cabin_class' WHEN length(sales_channel) > 30 THEN 'sales_channel' WHEN length(payment_method) > 30 THEN 'payment_method' END AS error_column
  FROM clean
), loaded AS (SELECT * FROM tagged WHERE skip_reason IS NULL),
airline AS (
  SELECT CAST(row_number() OVER (ORDER BY first_id) AS INTEGER) AS airline_sk, airline_code, airline_name FROM (
    SELECT airline_code, airline_name, record_id AS first_id,
           row_number() OVER (PARTITION BY airline_code ORDER BY record_id) AS rn FROM loaded) WHERE rn = 1
),
stats AS (
  SELECT l.airline_code, a.airline_name, CAST(count(*) AS BIGINT) AS flights,
         CAST(sum(l.ticket_price_usd_est) AS DECIMAL(20, 2)) AS revenue, avg(CAST(l.delay_min AS DOUBLE)) AS avg_delay
  FROM loaded l JOIN airline a ON l.airline_code = a.airline_code GROUP BY l.airline_code, a.airline_name
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, airline_code) AS INTEGER) AS rank, airline_code, airline_name, avg_delay FROM stats
