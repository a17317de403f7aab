"""Football match analytics on Spark: from raw provider files to tested marts."""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python functions that run inside tasks, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
