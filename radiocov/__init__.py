"""Coverage analytics for LTE measurement reports, on Apache Spark.

The packages are listed in data flow order:

``sources``    readers for registries, archives, XML and CSV; table storage
``functions``  SQL expressions for signal levels, file names, timestamps and text
``operators``  transformations for samples, counters, roll-ups, reports, the ledger and geolocation
``analysis``   trends, neighbour relations and network planning
``models``     models trained on the measurements
``plans``      restartable batch jobs that write to a warehouse
``streaming``  streaming versions of those jobs, and live views
``queries``    all of the above, ready to run on a directory of Parquet tables
"""

__version__ = "0.1.0"
