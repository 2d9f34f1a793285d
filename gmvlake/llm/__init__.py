"""Preparing text corpora for language-model training, on Spark.

Operators take and return DataFrames:

- ``quality``: a byte-level convolutional quality classifier.
- ``token_files``: token ids in entropy-coded block tables.
- ``decontaminate``: passages of evaluation sets found in documents.
- ``substrings``: passages repeated across documents.
- ``near_duplicates``: groups of documents that share most of their text.
- ``warc``: web archives as chunked record tables.
- ``url_lists``: captures judged by dated URL lists.
- ``line_frequency``: text rules and boilerplate lines per host.
- ``bpe_stream``: streaming byte-pair encoding and decoding.
- ``token_counts``: token counts by array merging.
- ``toxicity``: toxic passages and a probability per document.
- ``alignment``: how the tokens of two tokenizers overlap.
- ``conversation_tree``: shared beginnings of conversations as a prefix tree.

``jobs`` runs them over the tables of a folder. ``texts``, ``hashing``,
``pieces``, ``vocabulary``, ``tables`` and ``components`` hold what they share.
"""
