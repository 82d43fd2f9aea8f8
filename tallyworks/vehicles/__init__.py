"""Electric vehicle registrations: reports, raw export ingestion and imputation of missing ranges."""
