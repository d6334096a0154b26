"""reviewlens: review analytics on Spark.

Composable DataFrame-to-DataFrame operators for app-store reviews: cleaning and
deduplication, lexicon and model sentiment, summaries per bank and rating,
keyword and theme mining with TF-IDF and k-means, drivers and pain points,
rule-based advice, bias checks, warehouse loads and streaming collection.

Every operator takes and returns Spark DataFrames and uses built-in Spark SQL
expressions or MLlib, so the work is planned by Catalyst and spread over the
cluster. Parameter tables (lexicon, stop words, lemmas, advice rules) are
passed in as DataFrames.
"""

__version__ = "0.1.0"
