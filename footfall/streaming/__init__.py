"""Structured Streaming jobs. Each is also available as a ``python -m footfall`` command.

A job function only defines the query and returns a :class:`~footfall.streaming.job.StreamingJob`.
All progress is stored under its ``checkpoint`` folder, so a job recreated with the same arguments
resumes where it stopped. Outputs are tied to that checkpoint: a new one requires new output paths.

``lateness`` is how many seconds an event may lag behind the latest event and still be fully
processed. Rows that exceed it are logged and written with the invalid rows to ``quarantine`` or
``rejects``, which default to paths under the checkpoint. Their reject reason is ``too_late`` if
they contributed to no result, and ``partly_late`` if some of their results were already emitted.

``max_files`` limits the number of files per micro-batch.
"""
