"""cumulus: warehouse modelling and product analytics as Spark DataFrame operators.

The library turns a set of classic warehouse patterns into parameterised
``DataFrame -> DataFrame`` functions: cumulative snapshots, type 2 slowly
changing dimensions, date lists and activity bitmasks, metric arrays, property
graphs, growth accounting, retention, funnels, grouping-set dashboards, streaks,
bucketed and broadcast star joins, and Structured Streaming pipelines for
parsing, enrichment, windowed counts and sessions.

Layout:

* ``cumulus.functions``  column expressions (dates, tiers, bits, JSON)
* ``cumulus.operators``  DataFrame operators grouped by subject
* ``cumulus.sources``    readers and writers (tables, upserts, layouts)
* ``cumulus.streaming``  streaming parsers, windows, sessions and sinks
* ``cumulus.plans``      ready-made jobs over the raw tables, one function per
                         report, each taking ``(spark, base_dir)``
* ``cumulus.jobs``       command-line entry points that write tables
"""

__version__ = "0.1.0"
