"""Distributed suffix array, longest common prefix (LCP) array and repeat detection over many symbol sequences.

A suffix is identified by its ``sequence`` and ``offset``, and that key also defines which occurrence is earlier.
Each sequence ends with a unique sentinel, so repeats never cross sequence boundaries.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lead,
    lit,
    shiftright,
    size,
    zeroifnull,
    zip_with,
)

from isohyet.session import materialize

_CHUNK_BITS = 16
_LCP_ENTRY_SCHEMA = pa.schema(
    {
        "rank": "int64",
        "sequence": "int64",
        "offset": "int64",
        "lcp": "int64",
        "settled": "bool",
    }
)


def _exclusive_prefix_sum(column: str, order_by: str, *partition_by: str) -> Column:
    return F.sum(column).over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col(column)


def _refine_ranks(suffixes: DataFrame) -> DataFrame:
    """Break ties on ``rank`` using ``next``.

    A rank is the number of smaller suffixes, so the rank of an untied suffix is final. Equal pairs are pre-aggregated
    before the shuffle and the prefix sum is computed in chunks, so a skewed symbol never overloads a single task.
    """
    pairs = (
        suffixes.filter("tied")
        .groupBy("rank", "next", shiftright("next", _CHUNK_BITS).alias("chunk"))
        .count()
    )
    chunks = pairs.groupBy("rank", "chunk").agg(F.sum("count").alias("size"))
    chunks = chunks.select(
        "rank",
        "chunk",
        (col("rank") + _exclusive_prefix_sum("size", "chunk", "rank")).alias("base"),
    )
    pair_offsets = pairs.withColumn(
        "place", _exclusive_prefix_sum("count", "next", "rank", "chunk")
    ).join(chunks, ["rank", "chunk"])
    rank = coalesce(col("base") + col("place"), "rank")
    return suffixes.join(pair_offsets, ["rank", "next"], "left").select(
        "sequence",
        "offset",
        rank.alias("rank"),
        array_append("ranks", rank).alias("ranks"),
        coalesce(col("count") > 1, lit(False)).alias("tied"),
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort suffixes by prefix doubling, given rows of ``sequence``, ``offset`` and ``symbol`` (non-negative, no gaps).

    Returns each suffix with its final ``rank``, and its rank by the first ``2 ** k`` symbols in ``ranks[k]``. A
    sequence is excluded from further iterations once none of its suffixes is tied.
    """
    initial_columns = {
        "rank": lit(0).cast("long"),
        "ranks": array().cast("array<long>"),
        "tied": lit(True),
    }
    pending = symbols.withColumnRenamed("symbol", "next").withColumns(initial_columns)
    finished = []
    prefix_len = 1
    window = Window.partitionBy("sequence")
    while True:
        next_rank = coalesce(
            lead("rank", prefix_len).over(window.orderBy("offset")),
            -1 - col("sequence"),
        )
        ranked = materialize(
            _refine_ranks(pending).withColumns(
                {"next": next_rank, "open": F.max("tied").over(window)}
            )
        )
        finished.append(ranked.filter("NOT open"))
        pending = ranked.filter("open")
        prefix_len = 2 * prefix_len
        if pending.isEmpty():
            return materialize(
                reduce(DataFrame.union, finished).select(
                    "sequence", "offset", "rank", "ranks"
                )
            )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return each suffix's ``rank``, ``sequence``, ``offset`` and ``lcp`` (prefix length shared with its predecessor).

    Each pair of adjacent suffixes advances by the longest prefix on which their ranks match, until no rank matches.
    This takes one iteration per set bit in the result and avoids comparing symbols one by one.
    """
    previous = suffixes.select("sequence", "offset", "ranks", col("rank") + 1)
    previous = previous.toDF("other_sequence", "other_offset", "other_ranks", "rank")
    n_matching = size(
        F.filter(
            zip_with("ranks", "other_ranks", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    jump = F.pow(2, n_matching - 1).cast("long")
    pairs, jumps = suffixes.join(previous, "rank"), []
    while True:
        advanced = (
            pairs.withColumn("jump", jump)
            .filter("jump > 0")
            .drop("ranks", "other_ranks")
        )
        advanced = materialize(
            advanced.withColumns(
                {name: col(name) + col("jump") for name in ("offset", "other_offset")}
            )
        )
        jumps.append(advanced.select("rank", "jump"))
        pending = advanced.filter("jump > 1")
        if pending.isEmpty():
            break
        pairs = pending.join(suffixes.drop("rank"), ["sequence", "offset"])
        pairs = pairs.join(previous.drop("rank"), ["other_sequence", "other_offset"])
    lengths = (
        reduce(DataFrame.union, jumps).groupBy("rank").agg(F.sum("jump").alias("lcp"))
    )
    return suffixes.join(lengths, "rank", "left").select(
        "rank", "sequence", "offset", zeroifnull("lcp").alias("lcp")
    )


def _resolve_lcp_intervals(block: pa.Table, is_whole: bool) -> pa.Table:
    """Resolve the LCP intervals in a block of ranks, following Crochemore, Ilie and Smyth's online algorithm (2008).

    A suffix is resolved (``settled``) once the neighbour with the longer common prefix is an earlier occurrence, since
    no other earlier suffix can share more. It is then popped, and its neighbours keep the smaller LCP. Unresolved
    suffixes have strictly decreasing and then increasing LCPs, so at most two remain per interval depth.
    """
    entries = list(
        zip(
            *block.sort_by("rank")
            .select(_LCP_ENTRY_SCHEMA.names[:4])
            .to_pydict()
            .values()
        )
    )
    stack, resolved = [], []
    for rank, sequence, offset, lcp in (
        [*entries, (-1, -1, -1, 0)] if is_whole else entries
    ):
        while stack:
            top_key, top_lcp = stack[-1][1:3], stack[-1][3]
            resolved_by_left = top_lcp >= lcp and (
                top_lcp == 0 or len(stack) > 1 and stack[-2][1:3] < top_key
            )
            if not resolved_by_left and not (
                lcp >= top_lcp and (sequence, offset) < top_key
            ):
                break
            resolved.append((*stack.pop()[:3], max(lcp, top_lcp), True))
            lcp = min(lcp, top_lcp)
        stack.append((rank, sequence, offset, lcp, False))
    return pa.table(list(map(list, zip(*resolved, *stack))), schema=_LCP_ENTRY_SCHEMA)


def find_earlier_repeats(entries: DataFrame, block_bits: int = 10) -> DataFrame:
    """Given an LCP array, return the ``sequence``, ``offset`` and ``length`` of maximal runs that also occur earlier.

    Blocks of ranks are resolved in parallel. The few unresolved suffixes are regrouped into blocks covering
    ``2 ** block_bits`` times as many ranks, until a single block covers all of them.
    """
    schema = "rank long, sequence long, offset long, lcp long, settled boolean"
    rank_bits = max(entries.count().bit_length(), 1)
    levels = []
    for bits in range(block_bits, rank_bits + block_bits, block_bits):
        resolve = partial(_resolve_lcp_intervals, is_whole=bits >= rank_bits)
        level = materialize(
            entries.groupBy(shiftright("rank", bits)).applyInArrow(
                lambda block: resolve(block), schema
            )
        )
        levels.append(level.filter("settled AND lcp > 0"))
        entries = level.filter("NOT settled")
    by_end_offset = reduce(DataFrame.union, levels).groupBy(
        "sequence", col("offset") + col("lcp")
    )
    maximal_runs = by_end_offset.agg(
        F.min("offset").alias("offset"), F.max("lcp").alias("length")
    )
    return maximal_runs.select("sequence", "offset", "length")
