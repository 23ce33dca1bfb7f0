"""Text preprocessing for language model training: cleaning, deduplication, tokenization and packaging.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, each row is a separate document regardless of its id, empty input
produces empty output, and output columns overwrite input columns of the same name.
"""
