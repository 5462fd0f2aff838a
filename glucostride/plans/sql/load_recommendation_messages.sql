SELECT * EXCLUDE (band) FROM valid_recommendations
