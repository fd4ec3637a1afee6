SELECT *, count(*) AS copies FROM wages_masked GROUP BY ALL HAVING copies > 1
