"""Structured Streaming jobs.

Each job processes the data that has arrived since its last run, updates its tables and returns them. Schedule
it as often as needed against the same warehouse, which also stores its checkpoint.
"""
