"""postpulse: sentiment, keyword and topic analytics for short public posts on Spark.

Layers:

* ``postpulse.functions`` - column expressions (cleaning, tokens, dates, scores)
* ``postpulse.sources``   - post tables, word lists, message decoding, writers
* ``postpulse.operators`` - DataFrame-to-DataFrame operators (flags, report, summaries)
* ``postpulse.streaming`` - Structured Streaming jobs over message logs and folders
* ``postpulse.plans``     - ready-made jobs over a folder of tables
"""

__version__ = "0.1.0"
