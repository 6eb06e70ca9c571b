"""Column expressions shared by the operators: time, text, geohash and boxes."""
