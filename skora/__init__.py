"""skora: the data work around an image classifier, as Spark jobs.

The package loads labelled image collections and their metadata into
DataFrames, profiles them, finds near-duplicates and label conflicts by
embedding similarity, makes repeatable stratified splits, preprocesses and
augments images in bulk, fits classifier heads on stored embeddings, and
ensembles, evaluates and compares predictions.

Layout:

- ``sources``    readers and writers (manifests, image stores, submissions, validation folders)
- ``functions``  column expressions and small per-batch NumPy helpers
- ``operators``  ``DataFrame -> DataFrame`` building blocks
- ``plans``      end-to-end jobs that read a table folder and return a result
- ``streaming``  Structured Streaming jobs over arriving files and logs
"""

__version__ = "0.1.0"
