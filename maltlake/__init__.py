"""A PySpark data lake with raw, silver and gold layers for a paginated brewery directory."""

import sys

from pyspark import cloudpickle

from maltlake.errors import LakeError

__all__ = ["LakeError"]
__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
