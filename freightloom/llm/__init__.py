"""Prepare a text corpus for language model training: filtering, deduplication, tokenization and packing.

The operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``, and share these rules:

- Null text is treated as empty. There is no length limit, and text is never truncated before it is evaluated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of their names. An output column overwrites any existing
  column with the same name.
- Per-document operators keep every row, regardless of its id. Operators that compare documents first
  ensure that each one has a unique id; see ``corpus.ensure_unique_ids``.

Nothing else in the library imports this package.
"""
