"""Operators that prepare text for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- each text is processed in full, so a task's memory use is proportional to its longest text;
- each input row produces one output row, including duplicates and rows with a null id;
- empty input produces an empty result with the usual schema;
- other columns are ignored regardless of name, and filters pass them through unchanged.

Nothing else in the library depends on this package.
"""
