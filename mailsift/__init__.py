"""mailsift: a spam/ham text classifier that trains and scores on Spark.

Mail arrives as JSON envelope lines or as landed record tables. The library
decodes and validates it, cleans and hashes the message text into sparse
4096-bucket term vectors, updates Naive Bayes, linear SVM, perceptron and
k-means models one batch at a time, saves every model version as tables,
and reports accuracy, precision, recall and F1. Featurisation, learning,
scoring and evaluation all run as Spark jobs; only model-sized values ever
reach the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
