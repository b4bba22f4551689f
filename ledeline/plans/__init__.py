"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)``, passes the tables to an operator or job and returns the
result. Jobs write to scratch storage here; the CLI runs them against persistent paths. Where a
result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB reference
implementation, and the tests compare the two.

The query docstrings use these terms:

row
    One landed record. Every poll re-ingests a feed's current entries, so duplicates are expected.
headline
    A distinct (source, title) pair, timestamped with its first landing time.
article
    A distinct (source, URL) pair, whose title may change.
word
    A sequence of three or more letters a-z in the lowercased title that is not a stop word.
    The long stop list applies unless the short one is specified.
wording
    A title's normalized word sequence, which ignores case, punctuation and stop words.

String comparisons are exact, days and hours are in UTC, and ties are broken by code point order.
"""
