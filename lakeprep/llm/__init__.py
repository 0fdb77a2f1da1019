"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. Code that runs on Python workers is pickled
by value and shipped with each task, so the library does not need to be installed on executors.
"""

from pyspark import cloudpickle

import lakeprep

cloudpickle.register_pickle_by_value(lakeprep)
