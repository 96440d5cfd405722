SELECT y::INT AS year, m::INT AS month, f AS file_name,
       'https://data.example.org/download/' || y || '/' || f AS uri,
       f NOT IN (SELECT SOURCE_FILE FROM readings) AS to_fetch
FROM (SELECT y, m, 'traffic_density_' || y || lpad(m::VARCHAR, 2, '0') || '.csv' AS f
      FROM range(2020, 2023) a(y), range(1, 13) b(m))
