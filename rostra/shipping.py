"""Ship executor-side code with the tasks that use it.

Modules whose functions run on executors (the workbook decoder, the Unicode
normaliser) are pickled by value, so workers need not have this package
installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
