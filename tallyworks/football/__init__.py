"""Football analytics: team records, scorers, unbeaten streaks, ratings and the supporting ingestion jobs."""
