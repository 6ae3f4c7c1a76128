"""Idempotent writers that are safe to use when a job is rerun or restarted.

Each writer uses only its own paths under the given directory and leaves other contents of that
directory untouched.
"""
