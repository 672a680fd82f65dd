"""wagegrid: a Spark library that turns raw work-visa filings, wage-survey lines and
marketplace / lodging extracts into clean keyed tables, and answers reports over them.

Layout:

* ``sources``   -- declared input schemas, staging loads with quarantine, CSV readers,
                   and the snapshot table store that publishes outputs atomically.
* ``functions`` -- Column -> Column rules (occupation codes, date texts, content keys).
* ``operators`` -- DataFrame -> DataFrame building blocks (singletons, upserts,
                   quality checks, nesting, graph joins, connected components).
* ``plans``     -- the jobs: warehouse modeling and curation, reports, app store,
                   lodging graph, and the (spark, source_dir) runners for each.
* ``streaming`` -- Structured Streaming versions of the filing ingest jobs.
"""

__version__ = "0.1.0"
