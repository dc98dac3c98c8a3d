"""Sepsis analytics for intensive-care records on Apache Spark.

The package turns raw ICU extracts (patients, admissions, ICU stays, coded
diagnoses and lab results) into cleaned Silver tables, grades organ-score labs
with a partial SOFA score, flags sepsis candidates, builds a star schema, a
property-graph form of the cohort, cohort queries, alert feeds and streaming
variants. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes down all
of the work.

Subpackages:

* ``functions`` -- column expressions (score bands, hashed keys, time helpers,
  alert text).
* ``sources`` -- raw-table reads, the layered table store and the staged CSV
  lab-file loader.
* ``operators`` -- cleaning, scoring, summaries, star schema, cohort queries,
  graph form, alerts, dashboards, quality reports and the incremental merge.
* ``plans`` -- whole jobs that read a raw-table folder and write the layers.
* ``streaming`` -- Structured Streaming versions of the load, alert and
  candidate jobs.
"""

__version__ = "0.1.0"
