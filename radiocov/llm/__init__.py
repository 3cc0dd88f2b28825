"""Operators that prepare text corpora for training language models.

``toxicity``     toxicity scoring with a factorization machine over hashed terms
``quality``      quality scoring with a conditional random field over lines
``secret_scan``  credential detection by pattern matching and assignment tracking
``exact_dedup``  exact deduplication with an extendible-hash index
``jaccard``      near-duplicate detection with a metric join of shingle sets
``passages``     detection of passages repeated across documents, using compact windows
``simhash``      fingerprinting and neighbour search within a Hamming radius
``mixing``       temperature-based allocation of a token budget across sources
``pieces``       sampled SentencePiece segmentation and lossless decoding
``chat``         conversation reconstruction from event logs, with loss masks
``whitening``    embedding whitening to unit covariance with the Jacobi-Davidson method
``collocations`` frequent phrase mining with SON partitioning, scored by lift
``warc``         web archives in seekable Zstandard bundles
``queries``      entry points that run the above on a directory of Parquet tables

Document operators take a DataFrame with an integer id column and a text column. All other columns
pass through regardless of name, except that an output column replaces a same-named input column.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions with each task, so that executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
