"""churnlens: build, score and monitor subscriber-attrition classifiers on Spark.

The package turns a raw subscriber export into an encoded, correlation-selected
feature table, trains and compares MLlib classifiers, scores batches and
streams with champion/challenger routing, and measures drift, data quality and
serving health from the prediction and request logs.

Layout:

- ``sources``   table schemas, guarded reads, JSON payloads, versioned sinks
- ``functions`` column expressions shared by many operators (key hash, parsing)
- ``operators`` DataFrame -> DataFrame building blocks (cleaning, features,
  sampling, scoring, evaluation, drift, quality, serving metrics)
- ``plans``     jobs that read tables from a folder and compose operators
- ``streaming`` Structured Streaming versions of the scoring and monitoring jobs
"""

__version__ = "0.1.0"
