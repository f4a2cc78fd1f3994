"""Named queries over a dataset root, each a function of ``(spark, root)``.

* ``reports``: the three core reports and their text lines;
* ``sessions``: session tables, labels, gaps and time conversions;
* ``ingest``: raw-line parsing, strict validation and quarantine;
* ``jobs``: the report job (text, Parquet or both) and sink round trips;
* ``quality``: duplicates, clock anomalies, nulls, spellings, coverage;
* ``popularity``: artists, songs, days, months, countries, audiences;
* ``behaviour``: gaps, runs, skips, streaks, retention, per-user sessions;
* ``listening_time``: estimated hours of listening, from song lengths that the log implies;
* ``catalogue``: songs with their spellings merged, and plays linked to them;
* ``charts`` and ``year_review``: the weekly song chart, and each listener's year;
* ``approx``: sketches, quantiles, sampling, MinHash similarity;
* ``together``: songs played in the same sessions, and communities of artists;
* ``graph``: PageRank over session transitions;
* ``taste`` and ``recommend``: listener clusters and ALS recommendations.

Where a query's result can be stated in SQL, a ``NAME_SQL`` constant beside
it states it for DuckDB over the tables registered as views.
"""
