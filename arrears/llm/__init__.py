"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* null text is treated as an empty string, and rows with a null ``doc_id`` are processed normally;
* each input row produces one output row, so duplicates are preserved and empty input gives empty output;
* other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
