"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

This subpackage is self-contained apart from the library's storage and skew helpers, and nothing
else in the library imports it.

Unless an operator documents otherwise:

- a *word* is a run of characters other than ASCII whitespace, and null text is treated as empty;
- texts are processed in full, regardless of length;
- an output column overwrites an input column of the same name, and other columns pass through;
- empty input produces an empty result with the usual schema.
"""
