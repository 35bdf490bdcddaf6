"""Operators that prepare text, vectors and web pages as language-model training data.

Every operator takes and returns DataFrames; ``queries`` applies each one to a
folder of tables. Nothing outside this package imports it.

    personal_data      e-mail addresses, phone, card and account numbers with scores
    secret_scan        credentials, also inside encoded or compressed passages
    license_scan       licence notices and licence-tag expressions
    language_id        rank-order character profiles
    simhash            near-duplicate groups by 64-bit fingerprints
    text_fingerprint   order-independent fingerprints of a text's paragraphs
    sequence_packing   token sequences that keep a target mixture of sources
    piece_encoding     exact sub-word encoding and decoding
    vector_search      exact nearest vectors by inner product
    web_archive        WARC records packed in ZIP archives, read by byte range
    hard_negatives     near misses of other labels for contrastive training
    line_dedup         reversible removal of lines that many documents repeat
    prefix_trie        shared beginnings of conversations and what they save
"""
