"""Exact duplicates, found with two passes so that unique rows are never shuffled.

The first pass puts a hash of each text into a pair of Bloom filters: one of bits that are set at
all, and one of bits that are set twice. A hash sets a few bits of a single 64-bit word, so tasks
can build their own words and merge them. Only the second filter is kept. In the second pass, a row
that misses it is certainly unique and passes straight through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import find_runs
from gridtally.llm.frames import AliasedTable, Columns, per_group, map_slices
from gridtally.llm.text import ascii_lower
from gridtally.operators.skew import join_summary
from gridtally.sources.scratch import checkpoint_dataframe

# The default bound on the filter that is broadcast, which suits a few hundred million rows.
FILTER_BYTES = 32 * 2**20

_ROWS_PER_WORD = 4
_BITS_PER_HASH = 4
_BLOCK_WORDS = 128


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: Literal["smallest", "largest"] = "largest",
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Rows are a group if their texts are equal after ``normalise``, by SHA-256 of the whole text, and
    a null text counts as empty. Exactly one row of a group is kept: that with the largest or
    smallest ``doc_id``, a null id only if there is no other, and any one of several with that id.
    Repeated rows all count in the size. No rows give no rows.

    The filter is folded onto itself until it fits ``filter_bytes``. A fuller filter lets more rows
    shuffle but changes no result; a byte for every eight rows keeps most unique ones out.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    carried = AliasedTable(docs)
    text = normalise(F.coalesce(carried.text, F.lit("")))
    probed = flag_duplicate_candidates(carried.rows, F.xxhash64(text), filter_bytes)
    probed = probed.withColumn("text_sha256", F.sha2(text, 256))

    alone = {
        "keep_id": carried.doc_id,
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    unique = probed.where("NOT maybe_repeated").withColumns(alone)

    suspects = probed.where("maybe_repeated").withColumn(
        "row", F.monotonically_increasing_id()
    )
    suspects = checkpoint_dataframe(suspects)
    priority = carried.doc_id if keep == "largest" else F.bitwise_not(carried.doc_id)
    claim = F.struct(priority.alias("priority"), "row", carried.doc_id.alias("doc_id"))
    groups = suspects.groupBy("text_sha256").agg(
        F.max(claim).alias("keeper"), F.count("*").alias("group_size")
    )
    judged = join_summary(suspects, groups, "text_sha256", "group_size").withColumns(
        {"keep_id": F.col("keeper.doc_id"), "kept": F.col("row") == F.col("keeper.row")}
    )
    results = ("keep_id", "group_size", "kept", "text_sha256")
    return carried.restore(unique, *results).union(carried.restore(judged, *results))


def flag_duplicate_candidates(
    rows: DataFrame, fingerprint: Column, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Add ``maybe_repeated``: true wherever a 64-bit fingerprint occurs twice, seldom else."""
    if filter_bytes < 8 * _BLOCK_WORDS:
        raise ValueError(f"filter_bytes must be at least {8 * _BLOCK_WORDS}")
    n_words = max(_BLOCK_WORDS, 2 ** (rows.count() // _ROWS_PER_WORD).bit_length())
    n_folded = min(n_words, 2 ** ((filter_bytes // 8).bit_length() - 1))
    # The low bits of a fingerprint choose its word, and each six of the top bits one bit in it.
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(_fingerprint, {58 - 6 * n}) & 63))"
        for n in range(_BITS_PER_HASH)
    )
    # Behind a generator the fingerprint is computed once, however often it is used.
    hashed = rows.withColumn("_fingerprint", F.explode(F.array(fingerprint)))
    hashed = hashed.selectExpr(
        "*", f"_fingerprint & {n_words - 1} AS _word", f"{bits} AS _bits"
    )
    block = f"(_word % {n_folded}) div {_BLOCK_WORDS} AS _block"

    cells = hashed.selectExpr("_word", "_bits", "0L")
    cells = map_slices(
        cells, _merge_filter_words, "_word bigint, once bigint, twice bigint"
    )
    schema = "_block bigint, _words array<bigint>"
    repeats = per_group(
        cells.selectExpr("*", block), "_block", _build_filter_block, schema
    )
    repeats = F.broadcast(checkpoint_dataframe(repeats))
    probed = hashed.selectExpr("*", block).join(repeats, "_block", "left")
    hit = F.expr(f"(_words[int(_word % {_BLOCK_WORDS})] & _bits) <=> _bits")
    return probed.select(*rows.columns, hit.alias("maybe_repeated"))


def _merge_filter_words(words: pa.Array, once: pa.Array, twice: pa.Array) -> Columns:
    """One row per word. A bit is set twice if it was so in any row, or set at all in two."""
    order = np.argsort(words.to_numpy())
    words, once, twice = (column.to_numpy()[order] for column in (words, once, twice))
    starts, _ = find_runs(words)
    twice = np.bitwise_or.reduceat(twice, starts)
    for bit in range(64):
        twice |= (np.add.reduceat(once >> bit & 1, starts) > 1).astype(np.int64) << bit
    return {
        "_word": words[starts],
        "once": np.bitwise_or.reduceat(once, starts),
        "twice": twice,
    }


def _build_filter_block(cells: pa.RecordBatch) -> Iterator[Columns]:
    merged = _merge_filter_words(cells["_word"], cells["once"], cells["twice"])
    words = np.zeros(_BLOCK_WORDS, np.int64)
    np.bitwise_or.at(words, merged["_word"] % _BLOCK_WORDS, merged["twice"])
    yield {"_block": cells["_block"][:1], "_words": [words]}
