"""Hashtag analytics on tables and streams of social posts, built on Spark.

Statuses are flattened and filtered, published to a message log as JSON, archived in a
master table keyed by tweet id, and counted per hashtag by a streaming speed layer and a
recomputing batch layer whose views are merged for serving.
"""
