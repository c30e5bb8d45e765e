-- Review volume and mean rating per brand, case ignored.
WITH stripped AS (
  SELECT regexp_replace(brand, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') AS brand,
         model_name, rating,
         regexp_replace(reviews, '^[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+|[\s\x{0B}\x{85}\x{2028}\x{2029}\p{Zs}]+$', '', 'g') AS r,
         replace(regexp_extract(price, '[0-9]([0-9,.]*[0-9])?', 0), ',', '') AS p
  FROM watch_listings
), parsed AS (
  SELECT brand, model_name, rating,
         CASE WHEN regexp_matches(r, '[Kk]$') THEN
                CASE WHEN regexp_matches(left(r, length(r) - 1), '^([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                     THEN CAST(round(CAST(left(r, length(r) - 1) AS DECIMAL(20, 6)) * 1000) AS BIGINT) END
              WHEN regexp_matches(replace(r, ',', ''), '^[0-9]+$') THEN CAST(replace(r, ',', '') AS BIGINT)
         END AS reviews,
         CASE WHEN regexp_matches(p, '^([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(p AS DECIMAL(12, 2)) END AS price
  FROM stripped
),
clean AS (SELECT brand, model_name, rating, reviews, price FROM parsed
  WHERE rating IS NOT NULL AND reviews IS NOT NULL)
SELECT upper(brand) AS brand, CAST(count(*) AS BIGINT) AS listings,
       CAST(sum(reviews) AS BIGINT) AS total_reviews, avg(rating) AS mean_rating
FROM clean
GROUP BY upper(brand)
