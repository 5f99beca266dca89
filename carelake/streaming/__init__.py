"""Micro-batch versions of the jobs. They accept arbitrarily late data and are idempotent on batch replay."""
