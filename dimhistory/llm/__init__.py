"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite
input columns with the same names and pass all others through. Each module documents how it
handles nulls, empty texts and duplicate rows.

Intermediate results are written to the shared ``spark.checkpoint.dir`` directory, and all randomness
is derived from hashes of the data, so a task retried on another executor produces the same rows.
"""
