"""Operators that prepare text, pages and vectors as training data for language models.

* ``language_id``    language of each document by hyperdimensional n-gram profiles
* ``exact_dedup``    exact copies, screened by binary fuse filters of earlier snapshots
* ``near_dedup``     near copies by SimHash fingerprints and BK-trees
* ``pseudonyms``     personal data replaced by format-preserving pseudonyms
* ``packing``        token sequences of fixed length with minimum bin slack
* ``token_file``     bit-packed token files with random access
* ``piece_encoding`` SentencePiece models run by the tokenizers library
* ``sharding``       shards of equal size from sampled splitters
* ``vector_search``  nearest vectors by inverted lists and an adaptive dimension scan
* ``page_text``      main text of web pages by minimum-cut labelling
* ``chat_examples``  conversations as examples with one trainable reply each
* ``spelling_variants``  words grouped with the common word they are misspelled from
* ``token_alignment``  tokens of two tokenizers over the same texts
* ``queries``        the jobs over a folder of input tables
"""
