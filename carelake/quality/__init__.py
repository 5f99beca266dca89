"""Data quality: the cleaning audit trail, validation checks and profiling of raw deliveries."""
