"""Readers and parsers for text lines, typed records and the message topic.

Every parser supports both batch and streaming DataFrames. It keeps all input rows, adds the typed
columns with the event time as ``ts``, and records any validation failure in ``reject_reason``.
"""
