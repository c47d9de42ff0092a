"""playscope: review analytics on Spark.

Batch and streaming jobs over an export of video-game reviews: cleaning and
typing the export, scoring reviews against their game's statistics, reviewer
profiles and relevancy, text terms and word-vector embeddings, bisecting
k-means clustering, a published serving table and the reports answered from it.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is partitioned across the cluster.
"""

__version__ = "0.1.0"
