"""forkcast: rating analytics and recipe recommendations as Spark DataFrame jobs.

The package cleans a raw ratings export into a typed rating log, profiles the
log, seeds new users from their stated tastes, trains an ALS latent-factor
model with MLlib and serves ranked, preference-filtered recommendations for a
whole table of questionnaire answers in one job.

Layout:

* ``sources``   declared schemas, table readers, CSV and rating-log sinks.
* ``functions`` column expressions (strict number parsing, cuisine codes,
  preference predicates).
* ``operators`` DataFrame -> DataFrame building blocks (cleaning, statistics,
  onboarding, model, serving).
* ``plans``     end-to-end batch jobs that wire operators to table locations.
* ``streaming`` Structured Streaming versions of the ingest and serving jobs.
"""

__version__ = "0.1.0"
