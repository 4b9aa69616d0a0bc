"""Operators for preparing language-model training text.

Each module holds one operator over DataFrames; ``jobs`` runs them over a folder of input tables:

* ``token_archive`` - token ids in a compressed, checksummed file format
* ``fingerprints`` - document fingerprints from prefix hashes
* ``line_dedup`` - removal of lines that many documents share
* ``ngram_join`` - groups of near-duplicate documents by word n-grams
* ``url_rules`` - allow and block rules for page addresses
* ``toxicity`` - a toxicity score that ignores which group a text mentions
* ``language`` - language identification
* ``chat`` - training examples from conversations
* ``packing`` - fixed-length training sequences with little padding
* ``dominance_packing`` - as few training sequences as possible over the whole corpus
* ``conversation_repair`` - cheapest edits that put the roles of a conversation in order
* ``conversation_trie`` - what conversations share from their first turn on
* ``decontamination`` - documents that contain benchmark items
"""
