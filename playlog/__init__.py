"""playlog: Spark jobs for music play logs.

Reads typed play tables or raw tab-separated play lines, and computes per-user
distinct-title counts, most played songs, listening sessions split at an
inactivity gap, and a family of listening, data-quality, streaming and
modelling reports. Every operator is a lazy DataFrame transformation.
"""

__version__ = "0.1.0"
