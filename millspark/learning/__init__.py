"""Models trained with Spark ML on the coil records and the sensor readings."""
