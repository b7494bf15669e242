"""Operators that preprocess a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is always processed in full.
- Invalid UTF-8 bytes are decoded as the replacement character U+FFFD.
- Each input row is handled separately, so duplicate rows and null or duplicate IDs are preserved.
  Empty input produces an empty result with the same output schema.
- Operators that add columns preserve existing ones, overwriting any with the same name.
  Operators that compare documents return only the ID and their own output columns.
"""
