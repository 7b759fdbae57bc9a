"""Command-line jobs that write tables.

Each job takes its input and output locations and its period as arguments,
reads the previous period from the target table, and replaces only its own
period, so reruns are safe.  Run with ``python -m cumulus.jobs.<name> --help``.
"""
