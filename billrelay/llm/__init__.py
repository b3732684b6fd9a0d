"""Operators that prepare text corpora for training language models.

====================  ==========================================================================
``html_text``         main-text extraction from web pages using tag-path ratios
``licenses``          license detection using pigeonhole seeds and bounded-error matching
``toxicity``          abusive clause detection using a weighted finite-state grammar
``near_duplicates``   near-duplicate grouping using an exact prefix-tree join on word shingles
``decontamination``   benchmark leakage detection using q-gram filtering and banded alignment
``vector_search``     exact top-k inner product search using columnar branch and bound
``chat``              chat template formatting with minimum-cost role repair
``bpe``               byte-level BPE encoding and decoding using recursive DuckDB queries
``token_store``       token files with Elias-Fano document boundaries
``sharding``          balanced sharding that co-locates linked documents using label propagation
``clustering``        k-means with geometric bound updates instead of full centroid drift
``mixing``            source mixing to target weights using weighted fair queueing
``whitening``         embedding whitening using shifted CholeskyQR
====================  ==========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
