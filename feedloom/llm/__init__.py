"""Corpus preprocessing for LLM training: scoring, cleaning, deduplication and packing.

The rest of the library does not import this package. All operators follow these conventions:

- Only explicitly referenced columns are read, so other columns can have any name.
- Null text is treated as empty. Rows with a null id can't be identified in results and are dropped.
- Rows with the same id are treated as duplicates.
- Text is never truncated, regardless of length, and empty input produces empty output.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
