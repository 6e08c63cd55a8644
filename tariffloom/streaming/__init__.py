"""Structured Streaming jobs.

Every job takes a trigger ``interval`` in seconds. If it is omitted, the job processes all available
data and stops. A job restarted on the same target resumes from its checkpoint.
"""
