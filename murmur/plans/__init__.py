"""Runnable jobs.

Each job takes ``(spark, root)``, where ``root`` is a table folder holding the
landed tables (``statuses``, ``post_lines``, ``messages``, ``lexicon``,
``modifiers``, ``tracked_phrases``, one ``<name>.parquet`` each), and returns a
DataFrame. Jobs that write (history folders, model files, streaming sinks) put
their output under a fresh run folder below ``spark.checkpoint.dir``.
"""
