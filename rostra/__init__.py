"""rostra: turn folders of messy spreadsheet enrollment reports into analytics tables on Spark.

Layers follow the usual medallion split:

* bronze  - sheet rows with report furniture stripped and columns named by position;
* silver  - typed, filled and flagged rows with a reporting period from the file name,
            plus an audit table of incomplete rows;
* gold    - yearly totals, top-k rankings and per-term breakdowns.

Row-level logic lives in ``functions`` (Column -> Column) and ``operators``
(DataFrame -> DataFrame) so batch and streaming jobs share it; ``sources`` reads
tables and workbooks, ``plans`` binds the operators to the enrollment report, and
``streaming`` runs the incremental, restartable jobs.
"""

__version__ = "0.1.0"
