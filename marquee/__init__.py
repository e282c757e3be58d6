"""marquee: Spark jobs that turn paginated movie-listing feeds into analytics tables.

The package is organised the way a Spark data team usually splits a code base:

- ``sources``   reading the listing, reply, lookup and landing tables, and
                classifying and parsing raw API replies;
- ``functions`` column expressions (strict dates, exact rounding, JSON checks,
                credential redaction, title normalisation);
- ``operators`` reusable DataFrame-to-DataFrame steps (unnesting, per-group
                top-k, lookup joins, change tracking, sketches, graphs);
- ``plans``     the reports and jobs built from those steps, and the
                versioned table sink they publish through;
- ``streaming`` Structured Streaming versions of the incremental jobs.

``marquee.jobs`` exposes every report and job as a function of
``(spark, folder)`` where ``folder`` holds the input tables as Parquet.
"""

__version__ = "0.1.0"
