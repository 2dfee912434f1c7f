"""DataFrame functions for sensor readings: minute statistics, time-series analyses and sketches."""
