"""cellarml: train, score and evaluate wine-quality models on Spark.

The library reads lab samples and raw ';'-separated export files, turns them
into labeled examples, trains forest, linear, logistic and Naive Bayes
models, scores tables in batch and as streams, and reports mean squared
error, per-class precision, recall and F-measure and their weighted
summaries, all as DataFrames.
"""

__version__ = "0.1.0"
