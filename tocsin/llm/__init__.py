"""Text corpus preparation for language model training.

``html_text``        main content extraction from web pages
``language``         language identification with a reject option
``quality``          quality rules and robust outlier detection on text statistics
``toxicity``         toxicity scores and evidence from the nearest labelled examples
``near_duplicates``  clustering of exact and near duplicates
``decontamination``  detection of exact and edited copies of benchmark items
``pii``              format-preserving pseudonymisation of personal data
``token_counts``     cached token counting
``mixing``           shuffled shards that mix sources in their target proportions
``chat``             conversations formatted as training text with a loss mask
``queries``          the operators as functions of ``(spark, data_dir)``

A document table has the columns ``doc_id`` and ``text``, plus ``lang`` and ``source`` where an
operator requires them. Null text is treated as empty. Columns added by an operator replace input
columns of the same name; other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
