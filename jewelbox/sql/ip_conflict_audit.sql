SELECT ip, count(*) AS location_rows,
       count(DISTINCT (country_long, region, city)) AS distinct_locations
FROM ip_locations WHERE ip IS NOT NULL
GROUP BY ip HAVING count(DISTINCT (country_long, region, city)) >= 2
