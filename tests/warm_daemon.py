"""PySpark daemon that preloads heavy libraries to reduce task startup time in tests.

Forked workers inherit the modules, and gc.freeze() excludes them from per-task garbage collection.
"""

import gc
import importlib

from pyspark import daemon

if __name__ == "__main__":
    for library in ("pandas", "pyarrow.compute", "pyspark.sql.functions"):
        importlib.import_module(library)
    gc.freeze()
    daemon.manager()
