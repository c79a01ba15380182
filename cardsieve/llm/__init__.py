"""Prepare text corpora for language-model training: filtering, deduplication, scoring, search and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Null text is treated
as empty, empty input gives empty output, and other columns are never read, regardless of their names.

- Per-document operators (`pii`, `toxicity`, `licenses`, `decontamination`) process every row
  independently, including rows with null or duplicate ids.
- Cross-document operators (`jaccard`, `de_bruijn`, `suffix_dedup`, `language_model`,
  `search`, `packing`) deduplicate by id, as described in `corpus.Corpus`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
