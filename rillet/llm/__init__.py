"""Preparing text for training language models: one module per operator.

``tokens`` encodes and decodes byte-pair tokens, ``piece_counts`` counts unigram
pieces, ``languages`` labels languages, ``line_templates`` drops recurring lines,
``near_duplicates`` links near copies, ``sketches`` fingerprints texts,
``packing`` fills training sequences, ``shards`` balances output shards,
``warc`` writes and reads web archives, and ``neighbours`` searches vectors.
"""
