"""Cached user and item rating blocks, and chained ALS half-steps over them."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from tastegraph.plans.alternating import kernel
from tastegraph.plans.alternating.kernel import NormalEquations
from tastegraph.plans.parallel import run_concurrently
from tastegraph.plans.ranking import with_running_total
from tastegraph.plans.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    setting,
    ensure_materialized,
    write_and_read,
)
from tastegraph.plans.skew import reusable_lookup
from tastegraph.sources.filesystem import HadoopPath

SOLVED_SCHEMA = "id long, n_ratings long, factors array<double>, squared_error double, objective double"
# Target number of terms summed per block in one half-step. Equivalent to a million ratings at five factors.
BLOCK_SUMS = 22_000_000
# Target number of edges for a block that is only used for label propagation.
LINKS_PER_BLOCK = 1_000_000
# Do not create blocks smaller than this just to use idle cores.
MIN_BLOCK_RATINGS = 50_000
# With at least this many ratings, community detection is cheaper than sending nearly every vector to every block.
MIN_NICHE_RATINGS = 2_000_000
# Number of label updates per side. Additional rounds have almost no effect.
LABEL_PROPAGATION_ROUNDS = 3
# An id is a hot key if its ratings alone exceed this fraction of a block's capacity.
BUSY_SHARE = 0.1
# Shuffle files stay on disk until a chain of half-steps ends. Within these bounds, chains are sized to fit CHAIN_BYTES.
# The maximum length also limits how much work is recomputed after losing an executor.
SHORTEST_CHAIN = 3
LONGEST_CHAIN = 13
CHAIN_BYTES = 1 << 30
# Number of recent checkpoints to retain during a fit. Older ones are deleted.
RETAINED_CHECKPOINTS = 3

_SIDES = ("user_id", "item_id")
_BLOCKS_SCHEMA = ", ".join(
    ["own_block int", *(f"{name} binary" for name in kernel.ARRAY_DTYPES)]
)
_MESSAGES_SCHEMA = "block int, sender int, is_summed boolean, records binary"
_MESSAGE_COLUMNS = ("sender", "is_summed", "records")
_REVISED_SCHEMA = (
    "block int, id long, n_ratings long, factors array<double>, "
    "is_woken boolean, has_moved boolean, is_changed boolean, gain double, objective double"
)


@dataclass(frozen=True)
class RatingBlocks:
    """The ``packed`` blocks of each side, keyed by id column name. Item blocks are numbered after user blocks.

    ``places`` maps each ``id`` to its ``block``, or is None with hash partitioning. A half-step sends at most
    ``n_routes`` vectors.
    """

    packed: dict[str, DataFrame]
    n_blocks: int
    equations: NormalEquations
    n_routes: int
    places: DataFrame | None = None
    _checkpoints: list[HadoopPath] = field(default_factory=list, init=False)

    @property
    def chain_length(self) -> int:
        """Number of half-steps to run between checkpoints."""
        step_bytes = 8 * self.equations.size * max(1, self.n_routes)
        return max(SHORTEST_CHAIN, min(LONGEST_CHAIN, CHAIN_BYTES // step_bytes))

    def half_steps(self, side: str, vectors: DataFrame, n_steps: int) -> DataFrame:
        """Run ``n_steps`` alternating half-steps, starting from the ``factors`` of every ``id`` on ``side``.

        Returns a checkpoint of the last side solved, valid until ``RETAINED_CHECKPOINTS`` newer ones exist.
        Its ``block`` column lets the next chain skip a join. The chain's shuffle files are deleted.
        """
        (other_side,) = set(self.packed) - {side}
        alternating_blocks = itertools.cycle(
            [self.packed[side], self.packed[other_side]]
        )
        df = self._with_blocks(side, vectors).select("block", "id", "factors")
        send, relay, finish = self._steps
        for blocks, step_udf in zip(
            alternating_blocks, [send, *[relay] * (n_steps - 1), finish], strict=False
        ):
            df = _cogroup_with_blocks(df, blocks, self.n_blocks, step_udf)
        # Partitioning is fixed, so AQE would only add the cost of replanning the whole chain after every stage.
        with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
            df._jdf.queryExecution().executedPlan()
        solved = df.checkpoint()
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
        if (scan := solved._jdf.logicalPlan()).nodeName() == "LogicalRDD":
            self._checkpoints.append(
                HadoopPath(solved.sparkSession, scan.rdd().getCheckpointFile().get())
            )
        if len(self._checkpoints) > RETAINED_CHECKPOINTS:
            self._checkpoints.pop(0).remove()
        return solved

    def revised(
        self, side: str, states: DataFrame, neighbor_states: DataFrame, tolerance: float
    ) -> DataFrame:
        """Update the ``states`` of one ``side`` with a half-step that solves only active ids; see ``kernel.revise``.

        Both inputs have a row of ``kernel.STATE_COLUMNS`` for every id on their side. The result adds each id's
        ``block``, plus its ``gain`` and ``objective``, which are 0 unless the id was solved.
        """
        (other_side,) = set(self.packed) - {side}
        send_updates_udf = _build_cogroup_udf(
            functools.partial(kernel.offer, equations=self.equations),
            kernel.STATE_COLUMNS,
        )
        revise = functools.partial(
            kernel.revise, equations=self.equations, tolerance=tolerance
        )
        states_df = self._with_blocks(side, states).select(
            "block", *kernel.STATE_COLUMNS
        )
        neighbors_df = self._with_blocks(other_side, neighbor_states).select(
            "block", *kernel.STATE_COLUMNS
        )
        incoming_df = _cogroup_with_blocks(
            neighbors_df, self.packed[other_side], self.n_blocks, send_updates_udf
        ).unionByName(states_df, allowMissingColumns=True)
        revise_udf = _build_cogroup_udf(
            revise, [*_MESSAGE_COLUMNS, *kernel.STATE_COLUMNS], _REVISED_SCHEMA
        )
        return _cogroup_with_blocks(
            incoming_df, self.packed[side], self.n_blocks, revise_udf
        )

    def _with_blocks(self, side: str, vectors: DataFrame) -> DataFrame:
        if self.places is None:
            return vectors.withColumn("block", _block_of("id", side, self.n_blocks))
        if "block" in vectors.columns:
            return vectors
        return vectors.join(
            self.places.where(_is_block_on_side(side, "block", self.n_blocks)).hint(
                "shuffle_hash"
            ),
            "id",
        )

    @functools.cached_property
    def _steps(self) -> list[Column]:
        step_funcs = (kernel.send, kernel.relay, kernel.finish)
        send, relay, finish = (
            functools.partial(func, equations=self.equations) for func in step_funcs
        )
        return [
            _build_cogroup_udf(send, ["id", "factors"]),
            _build_cogroup_udf(relay),
            _build_cogroup_udf(finish, returns=f"{SOLVED_SCHEMA}, block int"),
        ]


@contextmanager
def rating_blocks(
    ratings: DataFrame, equations: NormalEquations, n_blocks: int | None = None
) -> Iterator[RatingBlocks]:
    """Pack materialized, deduplicated ratings into blocks.

    Until the context exits, the blocks stay cached and are backed by files for fault tolerance.
    """
    spark = ratings.sparkSession
    n_ratings = ratings.count()
    block_capacity = BLOCK_SUMS // equations.n_sums
    n_blocks = n_blocks or _choose_block_count(ratings, n_ratings, block_capacity)
    folders = {name: scratch_folder(spark, name) for name in ("blocks", "places")}
    assignments = None

    with ExitStack() as cleanup_stack:
        for folder in folders.values():
            cleanup_stack.callback(HadoopPath(spark, folder).remove)
        with scratch_scope(spark), ExitStack() as repartition_stack:
            blocks = _build_hash_blocks(ratings, n_ratings, block_capacity, n_blocks)
            if n_blocks > 1 and n_ratings >= MIN_NICHE_RATINGS:
                hash_blocks, _ = repartition_stack.enter_context(
                    _cache_blocks(materialize(blocks, "hashed-blocks"), n_blocks)
                )
                assignments = write_and_read(
                    _assign_blocks_by_community(
                        _detect_communities(hash_blocks, n_blocks), n_blocks
                    ),
                    folders["places"],
                )
                blocks = _repartition_blocks(hash_blocks, assignments, n_blocks)
            blocks = write_and_read(blocks, folders["blocks"])
        cache_contexts = (
            _cache_blocks(
                blocks.where(_is_block_on_side(side, "own_block", n_blocks)), n_blocks
            )
            for side in _SIDES
        )
        cached, n_routes = zip(
            *run_concurrently(spark, cleanup_stack.enter_context, cache_contexts),
            strict=True,
        )
        yield RatingBlocks(
            dict(zip(_SIDES, cached, strict=True)),
            n_blocks,
            equations,
            max(n_routes),
            assignments,
        )


def detect_user_communities(pairs: DataFrame) -> DataFrame:
    """Return a scratch table with each user's ``id`` and community (``niche``).

    ``pairs`` can be any edge list with its endpoints named ``user_id`` and ``item_id``.
    """
    spark = pairs.sparkSession
    folder = scratch_folder(pairs.sparkSession, "niches")
    with scratch_scope(spark):
        edges = ensure_materialized(pairs, "links").withColumn("rating", F.lit(0.0))
        n_edges = edges.count()
        n_blocks = _choose_block_count(edges, n_edges, LINKS_PER_BLOCK)
        blocks = materialize(
            _build_hash_blocks(edges, n_edges, LINKS_PER_BLOCK, n_blocks),
            "hashed-blocks",
        )
        with _cache_blocks(blocks, n_blocks) as (hash_blocks, _):
            return write_and_read(
                _detect_communities(hash_blocks, n_blocks)
                .where("side = 0")
                .select("id", "niche"),
                folder,
            )


def _choose_block_count(ratings: DataFrame, n_ratings: int, block_capacity: int) -> int:
    parallelism = min(
        ratings.sparkSession.sparkContext.defaultParallelism,
        n_ratings // MIN_BLOCK_RATINGS,
    )
    return max(2, parallelism, math.ceil(n_ratings / block_capacity))


def _build_hash_blocks(
    ratings: DataFrame, n_ratings: int, block_capacity: int, n_blocks: int
) -> DataFrame:
    """Build the user and item blocks, hash-partitioned by id."""
    flagged_ratings = _with_hot_key_flags(
        ratings, _SIDES, n_ratings, BUSY_SHARE * block_capacity
    )
    users, items = (
        _build_block_entries(flagged_ratings, *side_pair, n_blocks)
        for side_pair in itertools.permutations(_SIDES)
    )
    return _packed(
        users.unionByName(items).mapInArrow(kernel.dispatch, _MESSAGES_SCHEMA), n_blocks
    )


def _packed(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Pack entry messages into user and item blocks, one block per task."""
    grouped = entries.repartitionById(2 * n_blocks, "block").groupBy("block")
    return grouped.applyInArrow(
        lambda messages: kernel.pack_block(messages), _BLOCKS_SCHEMA
    )


@contextmanager
def _cache_blocks(blocks: DataFrame, n_blocks: int) -> Iterator[tuple[DataFrame, int]]:
    """Cache materialized blocks, co-partitioned with their messages, and yield them with their route count."""
    cached = (
        blocks.repartitionById(n_blocks, "own_block")
        .sortWithinPartitions("own_block")
        .persist()
    )
    lineage = None
    try:
        # The planner only knows a cache's partitioning once the cache is materialized.
        route_bytes = cached.agg(F.sum(F.length("routes"))).first()[0] or 0
        lineage = cached._jdf.queryExecution().toRdd()
        yield cached, route_bytes // kernel.ARRAY_DTYPES["routes"].itemsize
    finally:
        cached.unpersist()
        if lineage is not None:
            lineage.cleanShuffleDependencies(True)


def _detect_communities(hash_blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Run label propagation on cached blocks and return ``side``, community (``niche``), ``id`` and ``load``."""
    users, items = (
        hash_blocks.where(_is_block_on_side(side, "own_block", n_blocks))
        for side in _SIDES
    )
    labels = users.groupBy("own_block").applyInArrow(
        lambda packed: kernel.send_initial_labels(packed), _MESSAGES_SCHEMA
    )
    vote_udf = _build_cogroup_udf(kernel.vote)
    count_votes_udf = _build_cogroup_udf(
        kernel.count_votes, returns="block int, id long, niche long, load long"
    )
    for side_blocks in [items, users] * (LABEL_PROPAGATION_ROUNDS - 1):
        labels = _cogroup_with_blocks(labels, side_blocks, n_blocks, vote_udf)
    labels = materialize(labels, "labels")
    labels = labels.unionByName(_cogroup_with_blocks(labels, items, n_blocks, vote_udf))
    communities = _cogroup_with_blocks(
        labels, hash_blocks, n_blocks, count_votes_udf
    ).withColumn("side", F.expr(f"block div {n_blocks}"))
    # Rehash the labels so that ids outside the large communities do not cluster in the same blocks.
    return communities.select("side", F.hash("niche").alias("niche"), "id", "load")


def _assign_blocks_by_community(communities: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``id`` a new ``block``.

    Each side is sorted by community and split by cumulative load, so blocks are balanced regardless of community size.
    """
    communities = materialize(communities, "niches")
    user_load, item_load = communities.agg(
        *(F.sum(F.when(F.col("side") == side, F.col("load"))) for side in (0, 1))
    ).first()
    cumulative_loads = with_running_total(
        communities, ["side", "niche", "id"], F.col("load"), "so_far"
    )
    block_index_sql = f"(so_far - 1 - side * {user_load}) * {n_blocks} div if(side = 0, {user_load}, {item_load})"
    return cumulative_loads.selectExpr(
        f"int(side * {n_blocks} + {block_index_sql}) AS block", "id"
    )


def _repartition_blocks(
    hash_blocks: DataFrame, assignments: DataFrame, n_blocks: int
) -> DataFrame:
    """Repack the cached blocks, moving each id to its newly assigned block."""
    user_block, item_block = (_block_of("id", side, n_blocks) for side in _SIDES)
    current_block = F.when(F.col("block") < n_blocks, user_block).otherwise(item_block)
    reassignments = assignments.select(
        current_block.alias("block"), "id", F.col("block").alias("new_block")
    )
    assignment_messages = _cogroup_with_blocks(
        reassignments,
        hash_blocks,
        n_blocks,
        _build_cogroup_udf(kernel.announce, ["id", "new_block"]),
    )
    return _packed(
        _cogroup_with_blocks(
            assignment_messages, hash_blocks, n_blocks, _build_cogroup_udf(kernel.move)
        ),
        n_blocks,
    )


def _build_cogroup_udf(
    func: Callable[..., pa.Table],
    input_columns: Sequence[str] = _MESSAGE_COLUMNS,
    returns: str = _MESSAGES_SCHEMA,
) -> Column:
    """Build a reusable cogroup UDF. ``applyInArrow`` would reserialize it for every cogroup, slowing small fits."""
    eval_type = PythonEvalType.SQL_COGROUPED_MAP_ARROW_UDF
    cogroup_udf = F.pandas_udf(
        lambda packed, incoming: func(packed, incoming), returns, eval_type
    )
    return cogroup_udf("own_block", *kernel.ARRAY_DTYPES, "block", *input_columns)


def _cogroup_with_blocks(
    df: DataFrame, blocks: DataFrame, n_blocks: int, cogroup_udf: Column
) -> DataFrame:
    """Cogroup the cached blocks with ``df`` by block number and apply ``cogroup_udf`` to each group."""
    grouped = df.repartitionById(n_blocks, "block").groupBy(F.col("block"))
    result_jdf = blocks.groupBy("own_block")._jgd.flatMapCoGroupsInArrow(
        grouped._jgd, cogroup_udf._jc
    )
    return DataFrame(result_jdf, df.sparkSession)


def _with_hot_key_flags(
    ratings: DataFrame, sides: tuple[str, str], n_ratings: int, most: float
) -> DataFrame:
    """Add a ``busy_<side>`` column per side that flags hot keys: ids with more than ``most`` ratings."""

    def find_hot_keys(side: str) -> DataFrame | None:
        hot_keys = ratings.groupBy(side).count().where(F.col("count") > most)
        return (
            materialize(hot_keys, "busy-ids")
            if n_ratings > most and hot_keys.count()
            else None
        )

    flagged_ratings = ratings.select(*sides, "rating")
    for side, hot_keys in zip(
        sides, run_concurrently(ratings.sparkSession, find_hot_keys, sides), strict=True
    ):
        if hot_keys is None:
            flagged_ratings = flagged_ratings.withColumn(f"busy_{side}", F.lit(False))
        else:
            flagged_ratings = reusable_lookup(flagged_ratings, hot_keys, side, "left")
            flagged_ratings = flagged_ratings.withColumn(
                f"busy_{side}", F.isnotnull("count")
            ).drop("count")
    return flagged_ratings


def _build_block_entries(
    flagged_ratings: DataFrame, side: str, other_side: str, n_blocks: int
) -> DataFrame:
    """Build the block entries for one side.

    A hot key stores only the ratings it shares with other hot keys, plus routes to its remaining neighbors' blocks.
    """
    entries = flagged_ratings.select(
        _block_of(side, side, n_blocks).alias("block"),
        F.col(side).cast("long").alias("id"),
        _block_of(other_side, other_side, n_blocks).alias("via_block"),
        F.expr(f"busy_{other_side} AND NOT busy_{side}").alias("is_summed"),
        F.col(other_side).cast("long").alias("via"),
        F.col("rating").cast("double"),
        F.expr(f"busy_{side} AND NOT busy_{other_side}").alias("is_elsewhere"),
    )
    routes = entries.where("is_elsewhere").drop("via", "rating").distinct()
    return (
        entries.where("NOT is_elsewhere")
        .unionByName(routes, allowMissingColumns=True)
        .drop("is_elsewhere")
    )


def _block_of(ids: str, side: str, n_blocks: int) -> Column:
    return (
        F.pmod(F.xxhash64(F.col(ids).cast("long")), F.lit(n_blocks)).cast("int")
        + _SIDES.index(side) * n_blocks
    )


def _is_block_on_side(side: str, block: str, n_blocks: int) -> Column:
    first_block = _SIDES.index(side) * n_blocks
    return F.col(block).between(first_block, first_block + n_blocks - 1)
