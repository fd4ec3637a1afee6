SELECT * FROM collapsed
