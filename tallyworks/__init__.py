"""Reports, ETL, streaming jobs and models for match results, vehicle registrations, purchases and text."""

__version__ = "0.1.0"
