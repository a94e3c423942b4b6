"""Preparation of text and embedding collections for model training.

Each module holds one operator on a ``documents`` or ``embeddings`` table and
the query that applies it to a table folder.  All of them spread their work
over Spark partitions; tables they must keep between steps are written under
the cluster's shared folder (``spark.checkpoint.dir``).
"""
