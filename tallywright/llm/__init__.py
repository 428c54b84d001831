"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns pass
through unchanged unless an output column of the same name overwrites them.
"""
