"""Inner products between two sets of sparse vectors, used for both similarity and top-N scoring.

A vector has an ``id`` and a value for each of its ``vias`` (dimensions); an item's vias are its raters, for
example. One set supplies the rows of the output matrix and the other the columns, and a cell exists where
the two share a via. A join followed by an aggregation would turn every co-rating pair into a Spark row to
be hashed and sorted. Instead, Spark groups the rows into tiles of bounded cost and sends each tile only the
posting lists (one per via) that it needs. Each task accumulates one row at a time and returns only the
requested cells.

``product``     the sparse matrix product
``vectors``     the sparse vector representation
``tiles``       tile sizing and data routing
``niches``      ordering of neighbour lists for locality, so that each tile needs few posting lists
``ceilings``    exact early termination for top-N weighted means, using upper bounds
``sieve``       shuffle-free prefiltering of entries that match no row
``hub``         exact pruning for a single high-degree via
``hub_cells``   exact pruning for multiple high-degree vias, with its numerical routines in ``hub_kernel``
``kernel``      the numerical routines that run inside a task
"""
