"""Default timestamps for job parameters.

They cover the four production weeks from 5 February 2024 and are fixed, so that a job given only
a source folder is reproducible. Scheduled runs pass their own values.
"""

from datetime import datetime

# Run timestamp for building the warehouse and resuming ingestion.
RUN_TIME = datetime(2024, 3, 5)

# The reporting period (end exclusive).
PERIOD_START = datetime(2024, 2, 5)
PERIOD_END = datetime(2024, 3, 4)

# Incremental load cutoff: coil records from this time on are not yet in the stored marts.
MARTS_BUILT_UNTIL = datetime(2024, 3, 1)

# Coil records in this period arrive late, after all other records.
LATE_DELIVERY = (datetime(2024, 2, 15), datetime(2024, 2, 25))

# Timestamps of the last complete load and the lookback run that follows it.
LOOKBACK_LOADED_AT = datetime(2024, 3, 3, 23, 40)
LOOKBACK_RUN_TIME = datetime(2024, 3, 3, 23, 50, 40)

# The time range to read from the signal lake (end exclusive).
LAKE_RANGE_START = datetime(2024, 2, 29, 23, 55, 30)
LAKE_RANGE_END = datetime(2024, 3, 3, 23, 45)

# Train/test cutoffs: models are trained on data before these times and evaluated on the rest.
COIL_MODELS_TRAINED_UNTIL = datetime(2024, 2, 26)
SIGNAL_MODELS_TRAINED_UNTIL = datetime(2024, 3, 1)
