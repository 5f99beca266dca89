"""Staging, fact and KPI tables, and the idempotent loads that maintain them."""
