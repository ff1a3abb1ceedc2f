SELECT -4 AS intercept, [CASE WHEN i <= 100 THEN cos(i) / 20 ELSE 0.05 END FOR i IN range(121)] AS weights
