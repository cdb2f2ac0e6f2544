"""Partition a sparse matrix product into tiles of bounded size.

A tile is a block of rows plus the via lists those rows reference. A via is the product's join key, and a via list is
its posting list: all entries on the other side with that key. When the column vectors are much larger than the rows,
it is cheaper to partition the columns into a few stripes and replicate the rows instead. If the columns don't fit in
a few stripes, the sides are swapped: the columns are partitioned into blocks, and each block receives only the row
entries that match its vias. The larger side is therefore shuffled once, regardless of size.

A block of neighbour lists joins to far more entries than it contains, and mostly the same ones as the next block. Its
task therefore keeps the block in memory and processes the via lists in a few *passes* (the ``turn`` column), one
stripe of ids at a time. A block can then hold whole clusters (the ``niche`` column) in the same amount of memory, and
the via lists are replicated to far fewer blocks.

Large sets of tiles are shuffled in sequential *waves*, so only one wave's replicated data is on disk at a time.

Entries are packed into records of parallel arrays: ``id``, ``via``, ``value`` and the statistics. A single-element
array represents a value that is constant across its record.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.plans.ranking import with_running_total
from tastegraph.plans.scratch import materialize
from tastegraph.plans.skew import HotKeys, lookup, reusable_lookup
from tastegraph.plans.sparse.kernel import ALL_PASSES, compute_run_starts, stripe_of
from tastegraph.plans.sparse.niches import niches_of
from tastegraph.plans.sparse.vectors import stat_columns, to_entries, to_links

# Maximum entries per side in one tile. An entry takes 60 to 100 bytes of worker memory, and an executor runs one
# worker per core.
TILE_ENTRIES = 2_000_000
# Below this many entries per tile, task overhead outweighs the extra parallelism.
MIN_TILE_ENTRIES = 8_000
# Entries per packed record. Longer via lists are split across multiple records.
RECORD_ENTRIES = 4_096
# Each stripe reprocesses every row, so additional stripes cost more than they save.
MAX_STRIPES = 16
# Stripes are replicated to every block, so cap the number of blocks created just to use idle cores.
MAX_STRIPE_COPIES = 8
# Maximum levels of pairwise merging for blocks that share via lists. This bounds the products computed per tile.
MAX_JOININGS = 6
# Number of passes over the via lists. Each pass rescans the block's own entries.
TURNS = 4
# Target entries shuffled per wave. Each wave rereads all via lists, so beyond MAX_WAVES the wave size grows instead.
WAVE_ENTRIES, MAX_WAVES = 500_000_000, 12
# Above MIN_WAVE_ENTRIES, a wave is also capped at WAVE_COPIES times the input size, so disk usage scales with the input.
MIN_WAVE_ENTRIES, WAVE_COPIES = 125_000_000, 2
# Sampling threshold. At this size, joining every entry to its via list length uses more disk than the product itself.
MIN_SAMPLED_ENTRIES = 2_000_000
# Short lists are then sampled at one via in SAMPLING_STEP. A full tile still has hundreds of them in the sample.
SAMPLING_STEP, SHORT_LIST = 16, 512
# Clustering costs as much as shuffling every entry a few times. It only pays off above these per-entry and total loads.
NICHE_LOAD_PER_ENTRY = 16
MIN_NICHE_LOAD = 50_000_000
# Above this many tiles, a task processes several tiles sequentially.
MAX_TASKS = 100_000
# Approximate cost of replicating a row entry to another stripe, relative to replicating a column entry.
_ROW_ENTRY_COST = 6
_MASK_BITS = 64


@dataclass(frozen=True)
class Tiling:
    """A partitioning plan: ``placed`` holds the vectors with their ``block``, ``oversized`` any ids too large for a tile.

    The vectors are rows, or columns if ``by_columns`` is set. Each block processes its via lists in ``n_turns``
    passes. All waves of a product share the materialized ``via_lists``.
    """

    placed: DataFrame
    n_blocks: int
    n_stripes: int = 1
    oversized: DataFrame | None = None
    by_columns: bool = False
    n_turns: int = 1
    via_lists: DataFrame | None = None


@dataclass(frozen=True)
class _ListLengths:
    """Via list lengths, in total (``count``) and per pass (``by_turn``), for all long lists and one via in ``step``.

    Sampled short lists in ``drawn`` are weighted by ``step``. The resulting estimates only affect tiling, never results.
    """

    step: int
    drawn: DataFrame
    others: DataFrame | None

    @classmethod
    def of(cls, vectors: DataFrame, n_passes: int, step: int) -> _ListLengths:
        weight = F.when(F.count("*") > SHORT_LIST, 1).otherwise(step)
        per_pass = F.array(
            *(
                weight * F.count_if(stripe_of(F.col("id"), n_passes) == i)
                for i in range(n_passes)
            )
        )
        counts = (
            (weight * F.count("*")).alias("count"),
            per_pass.alias("by_turn"),
            (weight == 1).alias("is_exact"),
        )
        lengths = (
            to_links(vectors)
            .groupBy("via")
            .agg(*counts)
            .filter(F.col("is_exact") | _is_sampled(step))
        )
        lengths = materialize(lengths, "list-lengths")
        unsampled = (
            materialize(lengths.filter(~_is_sampled(step)), "long-lists")
            if step > 1
            else None
        )
        return cls(step, lengths, unsampled)

    def beside(self, links: DataFrame, *names: str) -> DataFrame:
        """Inner join ``links`` to the list lengths on ``via``, adding the columns in ``names``."""
        matched = lookup(
            links.filter(_is_sampled(self.step)),
            self.drawn.select("via", *names),
            "via",
        )
        if self.others is None:
            return matched
        return matched.unionByName(
            lookup(links, self.others.select("via", *names), "via")
        )


def count_vias(vectors: DataFrame) -> HotKeys:
    """Estimate the total entry count and the counts of the most frequent vias."""
    return HotKeys.of(to_links(vectors), "via", most_rows=RECORD_ENTRIES)


def plan_tiles(
    rows: DataFrame, cols: DataFrame, row_vias: HotKeys, col_vias: HotKeys
) -> Tiling:
    """Plan the tiles so that no task holds more than about ``TILE_ENTRIES`` entries per side at a time."""
    row_entries = max(1, row_vias.n_rows)
    col_entries = max(1, col_vias.n_rows)
    n_tasks = _choose_task_count(rows, row_entries + col_entries)
    n_stripes = _choose_stripe_count(row_entries, col_entries, n_tasks)
    if col_entries > n_stripes * TILE_ENTRIES or (
        row_entries > TILE_ENTRIES and _max_vector_length(rows) > TILE_ENTRIES
    ):
        return plan_by_load(rows, cols, row_vias, col_vias)

    # Any single row fits in a tile, as does a full stripe of columns, so hash partitioning the rows is enough.
    blocks_per_wave = (
        n_tasks
        if n_stripes == 1
        else min(MAX_STRIPE_COPIES, math.ceil(n_tasks / n_stripes))
    )
    n_blocks = blocks_per_wave * math.ceil(row_entries / TILE_ENTRIES / blocks_per_wave)
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    return Tiling(rows.withColumn("block", block), n_blocks, n_stripes)


def plan_by_load(
    rows: DataFrame, cols: DataFrame, row_vias: HotKeys, col_vias: HotKeys
) -> Tiling:
    """Plan load-balanced tiles for inputs of any size. A vector's load counts its entries plus those of its via lists.

    Vectors are sorted by a MinHash of their vias, weighted by list length. This tends to co-locate vectors that need
    the same long lists, so their block receives each list only once. Neighbour lists are sorted by cluster first and
    processed in multiple passes, unless the whole other side fits in one tile. Other vectors are also sorted by
    cluster if their load is high, so that a via list is sent to its own cluster's block and few others.
    """
    by_columns = col_vias.n_rows > _ROW_ENTRY_COST * row_vias.n_rows
    placed, routed = (cols, rows) if by_columns else (rows, cols)
    n_routed, n_placed = sorted([row_vias.n_rows, col_vias.n_rows])
    by_cluster = TILE_ENTRIES < n_routed < n_placed / _ROW_ENTRY_COST
    n_passes = TURNS if by_cluster else 1
    lengths = _ListLengths.of(
        routed, n_passes, SAMPLING_STEP if n_placed >= MIN_SAMPLED_ENTRIES else 1
    )
    loads = materialize(_estimate_loads(placed, lengths), "loads")
    eligible = loads.filter(f"load <= {TILE_ENTRIES // 4}")
    oversized = loads.filter(f"load > {TILE_ENTRIES // 4}")

    # Vectors are assigned to blocks by cumulative load, so a block can exceed its target by less than one vector.
    n_tasks = _choose_task_count(rows, row_vias.n_rows + col_vias.n_rows)
    total_load = eligible.agg(F.sum("load")).first()[0] or 1
    target_load = min(TILE_ENTRIES * 3 // 4, math.ceil(total_load / n_tasks))
    sort_keys = ["draw", "id"]
    if by_cluster or (
        n_routed > TILE_ENTRIES
        and total_load > max(MIN_NICHE_LOAD, NICHE_LOAD_PER_ENTRY * n_placed)
    ):
        sort_keys = ["niche", *sort_keys]
        eligible = materialize(eligible.join(niches_of(placed), "id", "left"), "loads")
    cumulative_loads = with_running_total(eligible, sort_keys, F.col("load"), "so_far")
    blocks = cumulative_loads.select(
        "id", F.floor((F.col("so_far") - 1) / target_load).cast("int").alias("block")
    )
    placed = reusable_lookup(placed, materialize(blocks, "blocks"), "id")
    n_blocks = math.ceil(total_load / target_load)
    oversized = None if oversized.isEmpty() else oversized.select("id")
    if n_blocks < 2 * n_tasks:
        return Tiling(placed, n_blocks, 1, oversized, by_columns)
    n_levels = min(MAX_JOININGS, (n_blocks // n_tasks).bit_length() - 1)
    return Tiling(
        *_coalesce_blocks(placed, lengths, n_levels, n_passes),
        1,
        oversized,
        by_columns,
        n_passes,
    )


def split_into_waves(
    tiling: Tiling,
    rows: DataFrame,
    cols: DataFrame,
    row_vias: HotKeys,
    col_vias: HotKeys,
) -> list[Tiling]:
    """Split the tiling into waves of consecutive blocks to shuffle sequentially. Block numbers restart at 0 per wave."""
    entries_per_wave = min(
        WAVE_ENTRIES,
        max(MIN_WAVE_ENTRIES, WAVE_COPIES * (row_vias.n_rows + col_vias.n_rows)),
    )
    tiles_per_wave = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        entries_per_wave // TILE_ENTRIES,
    )
    # Each additional pass shuffles about half a tile of extra data.
    n_tiles = tiling.n_blocks * tiling.n_stripes * (1 + tiling.n_turns) / 2
    n_waves = min(MAX_WAVES, math.ceil(n_tiles / tiles_per_wave))
    wave_size = math.ceil(tiling.n_blocks / n_waves)
    block = F.col("block")
    if wave_size == tiling.n_blocks:
        return [tiling]
    if tiling.n_stripes == 1:
        routed = (rows, row_vias) if tiling.by_columns else (cols, col_vias)
        tiling = replace(
            tiling,
            via_lists=materialize(_build_via_lists(tiling, *routed), "via-lists"),
        )

    def build_wave(start: int) -> Tiling:
        placed = tiling.placed.filter(
            block.between(start, start + wave_size - 1)
        ).withColumn("block", block - start)
        return replace(
            tiling, placed=placed, n_blocks=min(wave_size, tiling.n_blocks - start)
        )

    return [build_wave(start) for start in range(0, tiling.n_blocks, wave_size)]


def gather_tiles(
    tiling: Tiling,
    rows: DataFrame,
    cols: DataFrame,
    row_vias: HotKeys,
    col_vias: HotKeys,
) -> DataFrame:
    """Co-locate the records of each ``tile`` in one partition. ``is_row`` distinguishes row from column records.

    For multi-pass tilings, the records within a tile are sorted by ``turn``.
    """
    pass_columns = {"turn": F.lit(ALL_PASSES)} if tiling.n_turns > 1 else {}
    if tiling.by_columns:
        sides = _route_via_lists(tiling, rows, row_vias), _as_records(
            tiling.placed
        ).withColumns(pass_columns)
    elif tiling.n_stripes == 1:
        sides = _as_records(tiling.placed).withColumns(pass_columns), _route_via_lists(
            tiling, cols, col_vias
        )
    else:
        stripe = stripe_of(F.col("id")[0], tiling.n_stripes).cast("int")
        sides = (
            _pack_rows(tiling, row_vias.n_rows).withColumn(
                "stripe", _explode_range(tiling.n_stripes)
            ),
            _as_records(cols)
            .withColumn("stripe", stripe)
            .withColumn("block", _explode_range(tiling.n_blocks)),
        )
    records = (
        sides[0]
        .withColumn("is_row", F.lit(True))
        .unionByName(sides[1].withColumn("is_row", F.lit(False)))
    )
    tile = (
        F.col("block") * tiling.n_stripes + F.col("stripe")
        if tiling.n_stripes > 1
        else F.col("block")
    )
    records = records.withColumn("tile", tile).drop("block", "stripe")
    # With few tiles, hash partitioning would cause skew: some tasks would get several tiles and others none.
    partitioned = records.repartitionById(
        min(tiling.n_blocks * tiling.n_stripes, MAX_TASKS), "tile"
    )
    # This record order usually lets the task skip sorting the entries.
    return partitioned.sortWithinPartitions(
        "tile", *pass_columns, "is_row", F.expr("if(is_row, get(id, 0), get(via, 0))")
    )


def _choose_stripe_count(row_entries: int, col_entries: int, n_tasks: int) -> int:
    """Return the power of two that minimizes shuffle size, increased if needed to fit a stripe in a tile."""
    imbalance = col_entries / (_ROW_ENTRY_COST * row_entries)
    if imbalance <= 1:
        return 1
    optimal_count = min(n_tasks, math.sqrt(n_tasks * imbalance))
    return min(
        MAX_STRIPES,
        2
        ** max(
            round(math.log2(optimal_count)),
            math.ceil(math.log2(col_entries / TILE_ENTRIES)),
        ),
    )


def _max_vector_length(vectors: DataFrame) -> int:
    return (
        vectors.groupBy("id")
        .agg(F.sum(F.size("vias")).alias("length"))
        .agg(F.max("length"))
        .first()[0]
    )


def _choose_task_count(rows: DataFrame, n_entries: int) -> int:
    return max(
        1,
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            n_entries // MIN_TILE_ENTRIES,
        ),
    )


def _is_sampled(step: int) -> Column:
    return F.pmod(F.xxhash64("via"), F.lit(step)) == 0


def _estimate_loads(placed: DataFrame, lengths: _ListLengths) -> DataFrame:
    """Estimate the ``load`` of each non-empty vector and compute the MinHash of its vias as ``draw``."""
    links = to_links(placed)
    hash_score = -F.log(F.xxhash64("via") / 2.0**64 + 0.5)
    # Sampling must not bias the sort order, or vectors with underestimated loads would all land in the same blocks.
    weighted_score = F.when(F.col("is_exact"), hash_score / (F.col("count") + 1))
    list_loads = lengths.beside(links, "count", "is_exact").select(
        "id", "count", weighted_score.alias("draw")
    )
    entry_loads = links.select("id", F.lit(1).alias("count"), hash_score.alias("draw"))
    return (
        list_loads.unionByName(entry_loads)
        .groupBy("id")
        .agg(F.sum("count").alias("load"), F.min("draw").alias("draw"))
    )


def _coalesce_blocks(
    placed: DataFrame, lengths: _ListLengths, n_levels: int, n_passes: int
) -> tuple[DataFrame, int]:
    """Merge up to ``2 ** n_levels`` consecutive blocks while they fit in a tile, counting shared via lists once."""
    block_vias = lengths.beside(
        placed.select("block", F.explode("vias").alias("via")), "by_turn"
    ).distinct()
    group = F.shiftright("block", n_levels)
    previous_block = F.lag("block", default=-1).over(
        Window.partitionBy("via", group).orderBy("block")
    )
    entry_loads = placed.select(
        "block", F.lit(-1).alias("previous"), F.size("vias").alias("own")
    )
    block_vias = block_vias.withColumn("previous", previous_block).unionByName(
        entry_loads, allowMissingColumns=True
    )
    list_loads = F.array(
        *(F.zeroifnull(F.sum(F.col("by_turn")[i])) for i in range(n_passes))
    )
    loads = block_vias.groupBy("block", "previous").agg(
        F.zeroifnull(F.sum("own")).alias("own"), list_loads.alias("lists")
    )
    capacity = TILE_ENTRIES

    def find_run_starts(group_loads: pa.Table) -> pa.Table:
        return compute_run_starts(group_loads, capacity)

    run_starts = materialize(
        loads.groupBy(group).applyInArrow(find_run_starts, "block int, start int"),
        "runs",
    )
    numbered = with_running_total(
        run_starts, ["block"], F.expr("int(block = start)"), "number"
    )
    block_mapping = materialize(
        numbered.selectExpr("block", "int(number - 1) AS number"), "tile-numbers"
    )
    renumbered = (
        reusable_lookup(placed, block_mapping, "block")
        .drop("block")
        .withColumnRenamed("number", "block")
    )
    return renumbered, run_starts.filter("block = start").count()


def _as_records(vectors: DataFrame) -> DataFrame:
    scalar_columns = [
        name for name in ("id", *stat_columns(vectors)) if name != "block"
    ]
    records = vectors.withColumns({name: F.array(name) for name in scalar_columns})
    return records.withColumnsRenamed({"vias": "via", "values": "value"})


def _pack_rows(tiling: Tiling, n_entries: int) -> DataFrame:
    """Pack each block's entries into a few large records, which are cheap to replicate."""
    entries = to_entries(tiling.placed)
    bucket = F.pmod(
        F.xxhash64("id", "via"),
        F.lit(1 + n_entries // (tiling.n_blocks * RECORD_ENTRIES)),
    )
    fields = [name for name in entries.columns if name != "block"]
    packed = entries.groupBy("block", bucket).agg(
        F.collect_list(F.struct(*fields)).alias("entries")
    )
    return packed.select("block", *(f"entries.{name}" for name in fields))


def _build_via_lists(tiling: Tiling, vectors: DataFrame, vias: HotKeys) -> DataFrame:
    """Group entries by via into records of bounded length. In a multi-pass tiling, each record belongs to one pass."""
    entries = to_entries(vectors)
    pass_columns = (
        {"turn": stripe_of(F.col("id"), tiling.n_turns).cast("int")}
        if tiling.n_turns > 1
        else {}
    )
    fields = [name for name in entries.columns if name != "via"]
    position = F.row_number().over(Window.partitionBy(*vias.columns).orderBy("id")) - 1
    via_lists = (
        vias.salted(entries)
        .withColumns({"record": F.floor(position / RECORD_ENTRIES), **pass_columns})
        .groupBy(*vias.columns, "record", *pass_columns)
        .agg(F.collect_list(F.struct(*fields)).alias("entries"))
    )
    return via_lists.select(
        *vias.columns, *pass_columns, *(f"entries.{name}" for name in fields)
    )


def _route_via_lists(tiling: Tiling, vectors: DataFrame, vias: HotKeys) -> DataFrame:
    """Replicate each via list to every block that references its via."""
    via_lists = (
        _build_via_lists(tiling, vectors, vias)
        if tiling.via_lists is None
        else tiling.via_lists
    )
    fields = [name for name in via_lists.columns if name not in vias.columns]

    # Encode each via's target blocks as bitmasks to allow map-side aggregation.
    bit = F.col("block") % _MASK_BITS
    routes = (
        tiling.placed.select("block", F.explode("vias").alias("via"))
        .groupBy("via", (F.col("block") - bit).alias("first_block"))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
                "mask"
            )
        )
    )
    return (
        via_lists.join(vias.replicated(routes), vias.columns)
        .withColumn("bit", _explode_range(min(tiling.n_blocks, _MASK_BITS)))
        .filter(F.getbit("mask", "bit") == 1)
        .select(
            (F.col("first_block") + F.col("bit")).alias("block"),
            F.array("via").alias("via"),
            *fields,
        )
    )


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
