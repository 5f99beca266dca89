"""CLI entry point for `python -m carelake` and `spark-submit carelake/__main__.py`."""

from carelake.cli import main

main()
