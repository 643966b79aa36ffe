"""feedlake: load threat-intelligence feeds into schema-evolving tables with Spark, and analyse them.

Subpackages:

* ``sources``   - file manifests, period selection and format readers;
* ``functions`` - column expressions: parsing, normalisation, reshaping;
* ``operators`` - feed rules and reusable DataFrame operators (latest version,
  connected components, sessions, slowly changing history);
* ``sinks``     - partitioned tables with schema evolution, load history, drift reports;
* ``plans``     - the analytic jobs over feed tables;
* ``streaming`` - incremental loads and running aggregates over landing files.
"""

import sys as _sys


def _ship_with_tasks() -> None:
    # Functions that run inside Spark tasks (mapInPandas, applyInPandas) are
    # serialised with their code, so executors need no installed copy.
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(_sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_with_tasks()

__version__ = "0.1.0"
