"""Operators that turn raw documents into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Other columns pass through, and output
columns overwrite existing columns of the same name. See ``README.md`` in this folder.
"""

from pyspark import cloudpickle

import wickhouse

# Serialize the package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(wickhouse)
