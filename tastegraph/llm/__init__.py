"""Text corpus preprocessing for language-model training.

``exact_dedup``      exact deduplication using an extendible hash index on shared files
``line_dedup``       deduplication of line blocks copied from earlier documents, using patience diff
``substring_dedup``  exact detection of repeated word sequences, with a count-min sketch prefilter
``near_dedup``       SimHash near-duplicate grouping using covering locality-sensitive hashing
``quality``          repetition rules and a line-labelling conditional random field
``toxicity``         noisy-channel deobfuscation of words, followed by toxicity classification
``language_model``   scoring with a probabilistic suffix tree
``web_pages``        main-text extraction from HTML pages, with per-site boilerplate removal
``secret_scan``      credential detection, with a ledger of previous scans
``divergence``       divergence between the sources' term distributions, using one-hot matrix products
``clustering``       exact k-means over embeddings, using heaps to track distance bounds
``mixing``           downsampling and upsampling of sources to target weights
``tokenization``     SentencePiece encoding and decoding, with very large texts split across tasks
``jobs``             entry points that run these operators on the tables in a data folder

A document is a row with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text is
treated as empty, ids may be null or duplicated, each input row produces one output row, and empty input produces
empty output. Other columns may have any names: reports ignore them, and filters pass them through unchanged.

If the session doesn't set ``spark.sql.execution.arrow.maxBytesPerBatch``, the operators lower it to 7 MB.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
