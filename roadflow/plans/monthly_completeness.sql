-- Share of each month's hours in which a site reported.
SELECT geohash, year, month, hours_present, CAST(days * 24 AS INTEGER) AS hours_in_month,
       hours_present / (days * 24) AS completeness
FROM (SELECT GEOHASH AS geohash, CAST(year(DATE_TIME) AS INTEGER) AS year,
             CAST(month(DATE_TIME) AS INTEGER) AS month,
             count(DISTINCT date_trunc('hour', DATE_TIME)) AS hours_present,
             day(last_day(any_value(DATE_TIME))) AS days
      FROM readings WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL
      GROUP BY GEOHASH, year(DATE_TIME), month(DATE_TIME))
