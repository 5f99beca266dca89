"""End-to-end jobs that read input folders and publish tables."""
