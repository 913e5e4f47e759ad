"""Operators that turn web pages and documents into training data for language models.

``extraction``   main content extraction using per-host suffix arrays
``weak_rules``   quality classification by weak supervision (rule voting, no labels)
``rule_ensemble`` quality scoring with a small ensemble of learned rules
``toxicity``     misspelling-tolerant lexicon matching, weighted by context
``languages``    hierarchical language identification: family, then language
``secrets``      credential detection by pattern and poor tokenization efficiency
``jaccard``      exact near-duplicate clustering
``top_k``        exact maximum inner product search
``mixing``       source mixing to target weights, in shuffled shards
``packing``      token sequence packing to a fixed capacity
``queries``      each operator as a job taking ``(spark, data_dir)``

Documents are rows with ``doc_id`` and ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
