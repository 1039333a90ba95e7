"""eventflow: batch and streaming analytics for attendance, bank, retail and game data on Spark."""
