-- City by gender matrix of mean cleaned spend.
WITH uniq AS (
  SELECT DISTINCT full_name, city, category, spend, gender, signup_date FROM spend_records
), parsed AS (
  SELECT array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(full_name, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)', 1), lambda p: upper(p[1]) || lower(p[2:])), '') AS full_name,
         array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(city, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)', 1), lambda p: upper(p[1]) || lower(p[2:])), '') AS city,
         array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(category, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)', 1), lambda p: upper(p[1]) || lower(p[2:])), '') AS category,
         CASE WHEN regexp_matches(replace(regexp_replace(spend, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ',', '.'), '^([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(replace(regexp_replace(spend, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS spend,
         CASE WHEN gender IS NULL OR upper(regexp_replace(gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) = '' THEN 'N/A' WHEN upper(regexp_replace(gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) = 'MALE' THEN 'M'
              WHEN upper(regexp_replace(gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) = 'FEMALE' THEN 'F' ELSE upper(regexp_replace(gender, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g')) END AS gender,
         coalesce(CASE WHEN regexp_matches(regexp_replace(signup_date, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(signup_date, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END,
                  CASE WHEN regexp_matches(regexp_replace(signup_date, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(signup_date, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g'), '%d/%m/%Y') AS DATE) END) AS signup_date
  FROM uniq
), clean AS (
  SELECT full_name, city, category, coalesce(spend, (SELECT avg(spend) FROM parsed)) AS spend, gender, signup_date
  FROM parsed
)
SELECT city, avg(spend) FILTER (WHERE gender = 'F') AS mean_spend_f,
       avg(spend) FILTER (WHERE gender = 'M') AS mean_spend_m,
       avg(spend) FILTER (WHERE gender = 'N/A') AS mean_spend_na
FROM clean GROUP BY city
