SELECT * FROM wages_masked
