SELECT * EXCLUDE (slot) FROM delivered
