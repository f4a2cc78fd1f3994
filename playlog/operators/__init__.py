"""DataFrame-to-DataFrame operators over play logs.

* ``sessions``: gap-based sessions built from gap-wide time buckets, session
  bounds, ordered track lists, top-k sessions, histories;
* ``timeline``: previous/next play and running counts per user, computed in
  (user, hour) windows stitched at the hour edges;
* ``counts``: distinct titles, play counts, global and per-group top-k;
* ``graph``: PageRank over weighted edges with checkpointed rounds.
"""
