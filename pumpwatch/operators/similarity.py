"""Exact edit-distance similarity join that uses blocking to avoid a cross join within each group.

Based on the partition filter of Li, Deng, Wang and Feng (Pass-Join, VLDB 2012): if a name is split into k + 1
segments, any name within k edits contains one of them unchanged at nearly the same position. Names that
share such a segment form a block. Place names have many common segments ('santa ', ' do norte'), so oversized
blocks are split again after removing the shared segment and the block's common prefix and suffix.
Blocks that no longer shrink are compared in tiles.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.runtime import materialize_step


def find_similar_names(
    names: DataFrame,
    other_names: DataFrame,
    group_cols: Sequence[str],
    max_distance: int = 2,
    max_block_pairs: int = 4096,
) -> DataFrame:
    """Return all pairs of ``name`` values from ``names`` and ``other_names`` at most ``max_distance`` edits apart.

    Names are only paired when they match on ``group_cols``. The result has those columns, ``name``,
    ``other`` and their Levenshtein ``distance``. ``max_block_pairs`` is the number of comparisons above which
    a block is considered for another split; it affects performance only, never the result.
    """
    return find_similar_names_by_tile(
        names, other_names, group_cols, max_distance, max_block_pairs
    ).distinct()


def find_similar_names_by_tile(
    names: DataFrame,
    other_names: DataFrame,
    group_cols: Sequence[str],
    max_distance: int = 2,
    max_block_pairs: int = 4096,
) -> DataFrame:
    """Return the pairs of ``find_similar_names`` before deduplication, still partitioned by tile."""

    def build_entries(df: DataFrame, is_probe: bool, length_diff_sql: str) -> DataFrame:
        valid_names = (
            df.filter(all_not_null(*group_cols, "name"))
            .select(*group_cols, "name")
            .distinct()
        )
        initial_cols = aliased_exprs(
            block=f"xxhash64({', '.join(group_cols)})",
            rest="name",
            n_pairs="double('Infinity')",
        )
        return valid_names.select(
            "*",
            *initial_cols,
            *aliased_exprs(probes=str(is_probe), growth=length_diff_sql),
        )

    # The probe side gets one entry for each possible length difference between a name and its match.
    entries = build_entries(
        names, True, f"explode(sequence({-max_distance}, {max_distance}))"
    ).union(build_entries(other_names, False, "0"))
    final_entries = []
    while True:
        entries = materialize_step(_remove_segments(entries, group_cols, max_distance))
        blocks, metrics = Lookup.measure_with(
            _find_shared_blocks(entries, max_distance, max_block_pairs),
            n_crowded="count_if(crowded)",
        )
        entries = lookup_join(entries.drop("pairs_before"), blocks, ["block"])
        final_entries.append(entries.filter("NOT crowded"))
        if metrics["n_crowded"] == 0:
            return _compare(
                reduce(DataFrame.union, final_entries),
                group_cols,
                max_distance,
                4 * math.isqrt(max_block_pairs),
            )
        strip_affixes_sql = (
            "substr(rest, stem + 1, length(rest) - stem - ending) AS rest"
        )
        entries = (
            entries.filter("crowded")
            .selectExpr("* EXCEPT (rest)", strip_affixes_sql)
            .distinct()
        )


def _remove_segments(
    entries: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Emit one entry per candidate segment, hashing the segment into the block key and removing it from ``rest``.

    Segment i only needs checking with at most i edits before it and k - i after it, which bounds its shift.
    """
    segment_shifts = ", ".join(
        f"named_struct('segment', {segment}, 'shift', {shift})"
        for segment in range(k + 1)
        for shift in range(-segment, segment + 1)
    )
    return (
        entries.selectExpr(
            "*", "length(rest) - growth AS size", f"inline(array({segment_shifts}))"
        )
        .filter(
            f"size >= 0 AND IF(probes, abs(growth - shift) <= {k} - segment, shift = 0)"
        )
        .selectExpr(
            "*",
            f"int(size * segment DIV {k + 1}) + shift AS start",
            f"int(size * (segment + 1) DIV {k + 1}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= size + growth")
        .selectExpr(
            *group_cols,
            "name",
            "probes",
            "xxhash64(block, size, segment, substr(rest, start + 1, stop - start)) AS block",
            "concat(substr(rest, 1, start), substr(rest, stop + 1)) AS rest",
            "growth",
            "n_pairs AS pairs_before",
        )
    )


def _find_shared_blocks(entries: DataFrame, k: int, max_block_pairs: int) -> DataFrame:
    """Return the blocks with names from both sides, flagging those that need another split as ``crowded``.

    ``stem`` and ``ending`` are the lengths of a large block's common prefix and suffix. A split replicates every
    name about k + 1 times, so a block is split again only if its last split shrank it by more than that factor.
    With k or fewer characters left there are not enough for k + 1 segments, and most pairs match anyway.
    """
    block_stats = aliased_exprs(
        n_names="count_if(probes)",
        n_others="count_if(NOT probes)",
        pairs_before="max(pairs_before)",
        size="min(length(rest) - growth)",
        shortest="min(length(rest))",
        forward="array(min(rest), max(rest))",
        backward="array(min(reverse(rest)), max(reverse(rest)))",
    )
    should_split = f"n_pairs > {max_block_pairs} AND n_pairs * {k + 2} <= pairs_before"
    return (
        entries.groupBy("block")
        .agg(*block_stats)
        .selectExpr("*", "double(n_names) * n_others AS n_pairs")
        .filter("n_pairs > 0")
        .selectExpr(
            "*", f"IF({should_split}, {_common_prefix_sql('forward')}, 0) AS stem"
        )
        .selectExpr(
            "*",
            f"IF({should_split}, least({_common_prefix_sql('backward')}, shortest - stem), 0) AS ending",
        )
        .selectExpr("*", f"{should_split} AND size - stem - ending > {k} AS crowded")
        .select("block", "n_names", "n_others", "n_pairs", "stem", "ending", "crowded")
    )


def _common_prefix_sql(bounds_col: str) -> str:
    """Return SQL for the common prefix length of a [min, max] string pair. All strings between them share the prefix."""
    char_matches = f"zip_with(split({bounds_col}[0], ''), split({bounds_col}[1], ''), (a, b) -> a <=> b AND a <> '')"
    return f"int(array_position(array_append({char_matches}, false), false)) - 1"


def _compare(
    entries: DataFrame, group_cols: Sequence[str], k: int, tile_size: int
) -> DataFrame:
    """Return each block's pairs within ``k`` edits. Large blocks are tiled across partitions to avoid skew."""
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_tile_sql = f"pmod(xxhash64(name), ceil({{}} / {tile_size}))".format
    all_tiles_sql = f"explode(sequence(0, ceil({{}} / {tile_size}) - 1))".format
    names = aliased_exprs(
        name="name",
        tile_row=hashed_tile_sql("n_names"),
        tile_column=all_tiles_sql("n_others"),
    )
    other_names = aliased_exprs(
        other="name",
        tile_row=all_tiles_sql("n_names"),
        tile_column=hashed_tile_sql("n_others"),
    )
    join_keys = ["block", *group_cols, "tile_row", "tile_column"]
    names, other_names = (
        entries.filter(side_filter)
        .select("block", *group_cols, *columns)
        .repartition(n_partitions, *join_keys)
        for side_filter, columns in (("probes", names), ("NOT probes", other_names))
    )
    return (
        names.join(other_names.hint("merge"), join_keys)
        .selectExpr(
            *group_cols, "name", "other", f"levenshtein(name, other, {k}) AS distance"
        )
        .filter("distance >= 0")
    )
