"""stratum: layered (raw -> bronze -> silver -> gold) catalogue pipelines on Apache Spark.

The package is organised by role:

* ``functions``  - column expressions (lenient integer cast, text before a delimiter, category codes)
* ``operators``  - DataFrame -> DataFrame transforms (null defaults, quality rules, global dense rank, counts)
* ``sources``    - batch and streaming readers (CSV with inference or a stored schema, path and named tables,
                   files fetched from a base URI)
* ``sinks``      - batch writers (quoted CSV, guarded append, overwrite)
* ``streaming``  - incremental ingest and streaming table publication
* ``plans``      - the jobs that compose the above, and one function per catalogue query
"""

from stratum.lake import Lake

__all__ = ["Lake"]
