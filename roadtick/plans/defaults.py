"""Default parameters for the built-in jobs."""

from datetime import UTC, datetime

Seconds = tuple[int, int]
Period = tuple[datetime, datetime]

RUN_START = datetime(2024, 6, 21, 16, 20, 0, tzinfo=UTC)
SECOND_RUN_START = datetime(2024, 6, 21, 23, 45, 0, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2024, 6, 21, 16, 35, 30, tzinfo=UTC)

# Time ranges for the predefined queries: elapsed seconds for the statistics store, timestamps for the raw store.
QUESTION_SECONDS = (200, 500)
QUESTION_PERIOD = (
    datetime(2024, 6, 21, 16, 22, 0, tzinfo=UTC),
    datetime(2024, 6, 21, 16, 24, 5, tzinfo=UTC),
)

LOCAL_ZONE = "+03:00"

# Training data cutoff for each model.
SPEED_TRAINING_MINUTES = 20
TRIP_TRAINING_SECONDS = 900
TURN_TRAINING_END = datetime(2024, 6, 21, 16, 40, 0, tzinfo=UTC)
