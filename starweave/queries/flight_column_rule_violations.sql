-- Every broken target-column rule of every cleaned row.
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
)
SELECT record_id, 'departure_ts' AS column_name, 'required' AS rule FROM clean WHERE departure_ts IS NULL
UNION ALL
SELECT record_id, 'airline_code' AS column_name, 'required' AS rule FROM clean WHERE airline_code IS NULL
UNION ALL
SELECT record_id, 'passenger_id' AS column_name, 'required' AS rule FROM clean WHERE passenger_id IS NULL
UNION ALL
SELECT record_id, 'origin_airport' AS column_name, 'required' AS rule FROM clean WHERE origin_airport IS NULL
UNION ALL
SELECT record_id, 'destination_airport' AS column_name, 'required' AS rule FROM clean WHERE destination_airport IS NULL
UNION ALL
SELECT record_id, 'airline_code' AS column_name, 'too_long' AS rule FROM clean WHERE length(airline_code) > 10
UNION ALL
SELECT record_id, 'origin_airport' AS column_name, 'too_long' AS rule FROM clean WHERE length(origin_airport) > 10
UNION ALL
SELECT record_id, 'destination_airport' AS column_name, 'too_long' AS rule FROM clean WHERE length(destination_airport) > 10
UNION ALL
SELECT record_id, 'passenger_id' AS column_name, 'too_long' AS rule FROM clean WHERE length(passenger_id) > 50
UNION ALL
SELECT record_id, 'airline_name' AS column_name, 'too_long' AS rule FROM clean WHERE length(airline_name) > 100
UNION ALL
SELECT record_id, 'passenger_gender' AS column_name, 'too_long' AS rule FROM clean WHERE length(passenger_gender) > 15
UNION ALL
SELECT record_id, 'passenger_nationality' AS column_name, 'too_long' AS rule FROM clean WHERE length(passenger_nationality) > 5
UNION ALL
SELECT record_id, 'flight_number' AS column_name, 'too_long' AS rule FROM clean WHERE length(flight_number) > 20
UNION ALL
SELECT record_id, 'aircraft_type' AS column_name, 'too_long' AS rule FROM clean WHERE length(aircraft_type) > 20
UNION ALL
SELECT record_id, 'status' AS column_name, 'too_long' AS rule FROM clean WHERE length(status) > 20
UNION ALL
SELECT record_id, 'seat' AS column_name, 'too_long' AS rule FROM clean WHERE length(seat) > 10
UNION ALL
SELECT record_id, 'cabin_class' AS column_name, 'too_long' AS rule FROM clean WHERE length(cabin_class) > 30
UNION ALL
SELECT record_id, 'sales_channel' AS column_name, 'too_long' AS rule FROM clean WHERE length(sales_channel) > 30
UNION ALL
SELECT record_id, 'payment_method' AS column_name, 'too_long' AS rule FROM clean WHERE length(payment_method) > 30
UNION ALL
SELECT record_id, 'ticket_price_usd_est' AS column_name, 'overflow' AS rule FROM clean WHERE usd_raw IS NOT NULL AND (isnan(usd_raw) OR TRY_CAST(usd_raw AS DECIMAL(10, 2)) IS NULL)
