-- uses: enrich_readings
-- Enriched readings per address.
SELECT location, count(*) AS count
FROM enrich_readings
GROUP BY location
