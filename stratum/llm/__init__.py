"""Operators for preparing language-model training data: quality, licences, near
duplicates, languages, nearest neighbours, personal data, tokens, language-model
scores, chat formatting and source mixing."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
