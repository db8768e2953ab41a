CASE WHEN {{}} >= 3000 THEN 'HIGH' WHEN {{}} >= 1500 THEN 'MEDIUM' ELSE 'LOW' END
