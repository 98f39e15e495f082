"""murmur: windowed sentiment analytics for short public posts on Spark.

The package turns raw statuses into scored posts, rolls posts up into
event-time windows in batch and in Structured Streaming with the same
transforms, learns band-count models and baselines from history, and compares
the live feed with them.

Layout:

* ``murmur.sources``   -- reading landed tables, JSON history lines, message topics
* ``murmur.functions`` -- column expressions: text cleaning, tokens, bands, scoring
* ``murmur.operators`` -- DataFrame -> DataFrame transforms (windows, baselines, models)
* ``murmur.streaming`` -- streaming sinks, stateful operators and query runners
* ``murmur.plans``     -- runnable jobs, one per report, each taking (spark, root)
"""

__version__ = "0.1.0"
