"""rigflow: maintenance-workflow analytics and incremental table sync on Apache Spark.

The package turns offshore-platform maintenance records (notes, measures, status
history, long text, work orders and operations, equipment and functional-location
feeds) into workflow reports, data-quality profiles and incrementally synced
tables.  Everything is expressed with the DataFrame API so that Catalyst plans
the work and it scales out with the cluster.

Layout:

* ``sources``   - table readers, the versioned snapshot store and the control table
* ``functions`` - column expressions: text helpers, status rules, version picking
* ``operators`` - reusable multi-step operators: keyed upsert, replay-safe append,
                  hierarchy closure, event sequences, text similarity
* ``plans``     - the queries: reports, quality checks, history analytics, sync jobs
* ``streaming`` - the same jobs driven by Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
