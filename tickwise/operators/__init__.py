"""DataFrame -> DataFrame operators over ticks, quotes, models and records."""
