-- Per file: minimum above maximum, and average outside the two bounds.
SELECT SOURCE_FILE AS source_file,
       count(*) FILTER (WHERE MINIMUM_SPEED IS NOT NULL AND MAXIMUM_SPEED IS NOT NULL) AS n_both,
       count(*) FILTER (WHERE MINIMUM_SPEED > MAXIMUM_SPEED) AS n_min_above_max,
       count(*) FILTER (WHERE MINIMUM_SPEED IS NOT NULL AND MAXIMUM_SPEED IS NOT NULL AND AVERAGE_SPEED IS NOT NULL
                           AND (AVERAGE_SPEED < least(MINIMUM_SPEED, MAXIMUM_SPEED)
                           OR AVERAGE_SPEED > greatest(MINIMUM_SPEED, MAXIMUM_SPEED))) AS n_avg_outside
FROM readings
GROUP BY SOURCE_FILE
