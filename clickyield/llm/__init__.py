"""Turn web pages and raw documents into clean, packed training data for language models.

Documents are tables with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``.
Operators ignore all other columns, regardless of name, and filters pass them through unchanged.
"""
