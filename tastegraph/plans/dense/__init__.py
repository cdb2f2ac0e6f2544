"""Maximum inner product search between two tables of low-dimensional dense vectors, without scoring every pair.

Candidates are partitioned into equal-sized cells, each with a bounding box. A query first probes the cell with the
highest estimated score, which sets its pruning threshold. Queries with nearby initial cells are then batched into large
groups, and each group receives one copy of every cell whose bounds could improve any of its results. The group's task
scans those cells one at a time and keeps a running top N. Each query is therefore shuffled twice, regardless of how
many cells it searches.

``search``  the distributed search
``kernel``  the numerical routines run within each task
"""
