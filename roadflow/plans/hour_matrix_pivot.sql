-- Mean vehicle count per site at each hour of day.
SELECT GEOHASH AS geohash,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 0) AS h00,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 1) AS h01,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 2) AS h02,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 3) AS h03,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 4) AS h04,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 5) AS h05,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 6) AS h06,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 7) AS h07,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 8) AS h08,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 9) AS h09,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 10) AS h10,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 11) AS h11,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 12) AS h12,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 13) AS h13,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 14) AS h14,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 15) AS h15,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 16) AS h16,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 17) AS h17,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 18) AS h18,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 19) AS h19,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 20) AS h20,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 21) AS h21,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 22) AS h22,
       avg(NUMBER_OF_VEHICLES) FILTER (WHERE hour(DATE_TIME) = 23) AS h23
FROM readings
WHERE GEOHASH IS NOT NULL AND DATE_TIME IS NOT NULL
GROUP BY GEOHASH
