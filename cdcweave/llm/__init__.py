"""Operations of a training-data pipeline over a table of text documents.

Tasks carry this package's code with them, so executors need not have it installed.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
