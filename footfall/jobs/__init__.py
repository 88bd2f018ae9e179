"""Batch jobs that read from and write to paths. Each is also a ``python -m footfall`` command.

Jobs are idempotent and return their main output as read back from storage. Durations are whole
seconds.
"""
