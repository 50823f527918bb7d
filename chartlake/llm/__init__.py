"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, all operators handle edge cases the same way:

* Only the specified columns are read, so extra input columns never collide with an operator's own.
* Rows with a null id are dropped, because the output could not reference them.
* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* An empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
