SELECT * FROM ${clean_fare_taps}
