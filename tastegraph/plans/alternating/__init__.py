"""Block-partitioned alternating least squares (ALS): ratings are partitioned once and only vectors are shuffled.

Each side's ids are hash-partitioned into blocks, and each block stores the ratings of its ids. In a half-step, a block
receives the vectors it needs from the other side, solves its own, and sends each result once to every block that needs
it. This takes one shuffle.

With many hash-partitioned blocks, nearly every rating requires a vector to be shuffled. A large fit therefore first
detects communities in the rating graph by label propagation (Raghavan et al., 2007) and co-locates each community's ids
in the same blocks. A vector is then shuffled once for its community and once for each rating outside it. Data without
community structure sees no benefit and only pays for the detection. An id's ratings are summed in the same order in
any block.

An id with too many ratings for one block is a *hot key*, and its ratings are stored only in the other side's blocks.
Those blocks pre-aggregate its normal equations and send the partial sums instead of vectors. The equations are the same
either way, so the number of blocks and the choice of hot keys can adapt to data and cluster size without changing the
results.

``blocks``  block layout and chained half-steps
``kernel``  per-task numerical routines
"""
