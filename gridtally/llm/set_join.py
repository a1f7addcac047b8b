"""Exact, size-aware Jaccard similarity self-join using prefix filtering.

With tokens ordered by ascending frequency, two similar sets share one token within a short prefix
of each, and two within a prefix that is one longer. A *heavy* (large) set is added to the posting
list of each prefix token and scans those lists for candidates. A *light* (small) set has few rare
tokens, so it is indexed by pairs of prefix tokens instead, whose posting lists are far shorter.
The size boundary between the two is chosen to minimise estimated cost (Deng, Tao and Li, 2018).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.components import connected_components, relabel_nodes
from gridtally.operators.groups import spread
from gridtally.operators.skew import broadcast_if_fits, find_hot_keys, salted_join
from gridtally.sources.scratch import materialise_as_parquet

# Approximate cost of creating and shuffling one posting, measured in pairwise comparisons.
POSTING_COST = 50
# Posting lists are split into blocks of about this size to distribute the scan across tasks.
LIST_BLOCK = 200

# Sentinel token appended to every set so that single-token sets also produce a pair.
_PADDING = 0
# Indices of the 64-bit words in each set's bitmap, in which each token flips one bit.
_BITMAP_WORDS = range(4)


class SetSimilarityJoin:
    """Finds pairs of sets with a Jaccard similarity of at least ``min_percent`` percent.

    ``sets`` is a materialised table with a unique ``set_id`` and distinct, uniformly hashed bigint
    ``tokens``. Sets with fewer than ``heavy_from`` tokens are light; by default this boundary is
    chosen by estimated cost.
    """

    def __init__(
        self, sets: DataFrame, min_percent: int, heavy_from: int | None = None
    ) -> None:
        self._sets = sets
        self._percent = min_percent
        prefixes = materialise_as_parquet(self._prefixes(), "prefixes")
        self.heavy_from = (
            self._cheapest_boundary(prefixes) if heavy_from is None else heavy_from
        )
        self._postings = materialise_as_parquet(self._post(prefixes), "postings")

    def links(self) -> DataFrame:
        """Return each matching pair once, as ``a``, ``b``, ``n_common`` and ``n_union``."""
        return self._verified(
            self._scan(self._postings.withColumn("group", F.col("set.id")))
        )

    def components(self) -> DataFrame:
        """Return each ``set_id`` with its connected ``component`` in the similarity graph.

        Sets are first compared with the pivot of each posting list. The scan then skips pairs that
        are already connected, which avoids all-pairs comparison in large near-duplicate clusters.
        """
        groups = connected_components(self._verified(self._pairs_with_pivots()))
        postings = relabel_nodes(
            self._postings.withColumn("group", F.col("set.id")), "group", groups
        )
        bridges = materialise_as_parquet(
            self._verified(self._scan(postings)).select("a", "b"), "bridges"
        )
        merged_groups = connected_components(
            relabel_nodes(relabel_nodes(bridges, "a", groups), "b", groups)
        )
        singletons = self._sets.select("set_id", F.col("set_id").alias("component"))
        return relabel_nodes(
            relabel_nodes(singletons, "component", groups), "component", merged_groups
        )

    def _prefixes(self) -> DataFrame:
        """Compute each set's bitmap and prefix: its rarest tokens that also occur in other sets.

        Tokens unique to one set sort first, so they count towards its prefix length.
        """
        tokens = self._sets.select("set_id", F.explode("tokens").alias("token"))
        frequencies = tokens.groupBy("token").count().where("count > 1")
        word_index = F.pmod(F.shiftright("token", 6), F.lit(len(_BITMAP_WORDS)))
        bit_mask = F.expr("shiftleft(1L, int(token & 63))")
        bitmap = (
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
            for i in _BITMAP_WORDS
        )
        shared_tokens = (
            spread(_skew_join(tokens, frequencies, "token", "count"), ["set_id"])
            .groupBy("set_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                    "ordered"
                ),
                F.count("*").cast("int").alias("n_shared"),
                F.array(*bitmap).alias("bitmap"),
            )
        )
        sizes = self._sets.select("set_id", F.size("tokens").cast("long").alias("size"))
        slack = F.col("n_shared") - min_required_overlap(F.col("size"), self._percent)
        prefix = F.slice(
            F.array_append("ordered", F.lit(_PADDING).cast("long")), 1, slack + 2
        )
        eligible_sets = shared_tokens.join(sizes, "set_id").where(slack >= 0)
        return eligible_sets.select(
            "set_id", "size", "n_shared", "bitmap", prefix.alias("prefix")
        )

    def _cheapest_boundary(self, prefixes: DataFrame) -> int:
        """Return the light/heavy size boundary with the lowest estimated total cost.

        Each size class is costed under both strategies. A set's posting list lengths are estimated
        from its smallest token (heavy) or its two smallest tokens (light).
        """
        n_tokens = F.size("prefix").cast("double")
        sorted_prefix = F.sort_array("prefix")
        size_class = F.floor(F.log2("size")).alias("size_class")

        def estimate_cost(sign: int, n_postings: Column, probe: Column) -> DataFrame:
            grouped = prefixes.groupBy(size_class, probe.alias("probe"))
            signed_cost = sign * F.sum(n_postings) * (POSTING_COST + F.count("*"))
            return grouped.agg(signed_cost.alias("saving")).drop("probe")

        heavy_costs = estimate_cost(1, n_tokens - 1, sorted_prefix[0])
        light_costs = estimate_cost(
            -1, n_tokens * (n_tokens - 1) / 2, F.slice(sorted_prefix, 1, 2)
        )
        class_savings = sorted(
            heavy_costs.union(light_costs).groupBy("size_class").sum("saving").collect()
        )
        boundaries = [0, *(2 ** (size_class + 1) for size_class, _ in class_savings)]
        return boundaries[
            np.argmax(np.cumsum([0, *(saving for _, saving in class_savings)]))
        ]

    def _post(self, prefixes: DataFrame) -> DataFrame:
        """Build the inverted index, with one row per ``signature`` and ``set``.

        ``reach`` is an upper bound on the overlap with a set first encountered in that posting
        list. A light set large enough to match a heavy set is also added to the single-token
        lists, flagged as ``guest``.
        """
        is_light = F.col("size") < self.heavy_from
        leading_tokens = F.slice("prefix", 1, F.size("prefix") - 1)
        tokens = prefixes.select(
            "*", F.posexplode(leading_tokens).alias("place", "token")
        )
        single_tokens = tokens.where(
            F.col("size") * 100 >= self.heavy_from * self._percent
        )
        following_tokens = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
        token_pairs = tokens.where(is_light).select(
            "*", F.posexplode(following_tokens).alias("gap", "second")
        )

        def build_postings(
            df: DataFrame, signature: Column, n_skipped: Column, is_guest: Column
        ) -> DataFrame:
            max_overlap = F.col("n_shared") - n_skipped
            # Field order matters: it makes the minimum posting in a list the best pivot.
            posting = F.struct(
                (F.col("size") - max_overlap).alias("lost"),
                is_guest.alias("guest"),
                "size",
                F.col("set_id").alias("id"),
                max_overlap.alias("reach"),
                "n_shared",
                "bitmap",
            )
            return df.select(signature.alias("signature"), posting.alias("set"))

        return build_postings(
            single_tokens, F.col("token"), F.col("place"), is_light
        ).union(
            build_postings(
                token_pairs,
                F.xxhash64("token", "second"),
                F.expr("place + gap"),
                F.lit(False),
            )
        )

    def _pairs_with_pivots(self) -> DataFrame:
        pivots = self._postings.groupBy("signature").agg(
            F.min("set").alias("other"), F.count("*").alias("length")
        )
        pairs = _skew_join(
            self._postings, pivots.where("length > 1"), "signature", "length"
        )
        return self._candidates(pairs.where("set.id != other.id"))

    def _scan(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs from sets in different groups that share a posting list.

        Only sets outside the pivot's group probe a list, which still covers every cross-group pair.
        """
        list_stats = postings.groupBy("signature").agg(
            F.min(F.struct("set.lost", "group"))["group"].alias("main_group"),
            (F.min("group") < F.max("group")).alias("mixed"),
            F.min("set.size").alias("least_size"),
            F.count("*").alias("length"),
        )
        eligible = _skew_join(
            postings, list_stats.where("mixed"), "signature", "length"
        )
        eligible = eligible.where(
            self._enough(F.col("set.reach"), F.expr("set.size + least_size"))
        )
        n_blocks = F.ceil(F.col("length") / LIST_BLOCK)
        probe_side = eligible.where("group != main_group").withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
        )
        index_side = eligible.select(
            "signature",
            F.pmod(F.xxhash64("set.id"), n_blocks).alias("block"),
            F.col("set").alias("other"),
            F.col("group").alias("other_group"),
        )
        pairs = probe_side.join(index_side, ["signature", "block"])
        is_canonical_pair = F.expr("other_group = main_group OR group < other_group")
        return self._candidates(
            pairs.where(is_canonical_pair & F.expr("NOT (set.guest AND other.guest)"))
        )

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct ``set``/``other`` ID pairs that pass the positional and bitmap filters."""
        hamming_distance = sum(
            F.bit_count(F.expr(f"set.bitmap[{i}] ^ other.bitmap[{i}]"))
            for i in _BITMAP_WORDS
        )
        bitmap_bound = F.shiftright(
            F.expr("set.n_shared + other.n_shared") - hamming_distance, 1
        )
        max_overlap = F.least("set.reach", "other.reach", bitmap_bound)
        candidates = pairs.where(
            self._enough(max_overlap, F.expr("set.size + other.size"))
        )
        id_cols = F.least("set.id", "other.id").alias("a"), F.greatest(
            "set.id", "other.id"
        ).alias("b")
        return candidates.select(*id_cols).distinct()

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = materialise_as_parquet(candidates, "candidates")
        with_tokens = pairs
        for side in ("a", "b"):
            id_counts = pairs.groupBy(side).count()
            tokens = self._sets.selectExpr(
                f"set_id AS {side}", f"tokens AS {side}_tokens"
            )
            candidate_tokens = tokens.join(
                broadcast_if_fits(id_counts), side, "left_semi"
            )
            with_tokens = salted_join(
                with_tokens,
                candidate_tokens,
                side,
                find_hot_keys(id_counts, side, "count"),
            )
        # Wrap the intersection in explode() so it is computed once, even though a filter also uses it.
        n_common = F.explode(F.array(F.size(F.array_intersect("a_tokens", "b_tokens"))))
        size_sum = (F.size("a_tokens").cast("long") + F.size("b_tokens")).alias("both")
        overlaps = with_tokens.select("a", "b", size_sum, n_common.alias("n_common"))
        matches = overlaps.where(self._enough(F.col("n_common"), F.col("both")))
        return matches.selectExpr(
            "a", "b", "bigint(n_common)", "both - n_common AS n_union"
        )

    def _enough(self, overlap: Column, size_sum: Column) -> Column:
        return overlap.cast("long") * (100 + self._percent) >= size_sum * self._percent


def min_required_overlap(size: Column, min_percent: int) -> Column:
    """Return the minimum number of tokens a set of this size must share with any matching set."""
    return F.call_function("div", size * min_percent + 99, F.lit(100))


def _skew_join(
    df: DataFrame, summary: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Shuffle-join ``df`` to a per-key summary that grows with the input, salting hot keys."""
    summary = materialise_as_parquet(summary, f"{key}s")
    return salted_join(df, summary, key, find_hot_keys(summary, key, count_col))
