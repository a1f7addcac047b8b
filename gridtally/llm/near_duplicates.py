"""Near-duplicate detection using the exact Jaccard similarity of word shingle sets."""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import RaggedArray, mixed, is_run_start
from gridtally.llm.frames import (
    DOCUMENT_KEY,
    AliasedTable,
    Columns,
    to_byte_strings,
    join_documents,
    apply_arrow_udf,
)
from gridtally.llm.set_join import SetSimilarityJoin, min_required_overlap
from gridtally.llm.sharing import Records, find_records_with_shared_key
from gridtally.llm.words import hash_word_windows, hash_words
from gridtally.operators.skew import join_lookup, join_summary
from gridtally.sources.scratch import materialise_as_parquet

# Percentage points of the hash range to screen beyond the allowed percentage of unshared shingles.
_SCREENING_MARGIN = 20


class ShingleJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is ASCII-lowercased and split into words on ASCII whitespace. A document's set contains its
    distinct n-grams of ``shingle_words`` words, or its entire word sequence if that is shorter.
    Shingles are compared by 64-bit hash. Identical sets are deduplicated before the join.

    A null or blank text has an empty set and matches nothing, and texts are never truncated.
    Documents are ordered by ascending ``doc_id`` with nulls last; different texts with the same id
    have an arbitrary but deterministic order. Rows with the same id and text are treated as one
    document and get the same result. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        min_percent: int = 80,
        heavy_from: int | None = None,
    ) -> None:
        if shingle_words < 1 or min_percent not in range(1, 101):
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )
        self._docs = AliasedTable(docs)
        self._width = shingle_words
        self._screened = (
            (2**64 - 1) * min(100, 100 - min_percent + _SCREENING_MARGIN) // 100
        )

        self._members = materialise_as_parquet(
            self._summarise_documents(), "shingle-members"
        )
        classes = self._members.where("size > 0").groupBy(
            "digest", "label", "size", "n_screened"
        )
        classes = classes.agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
            F.count("*").alias("n_rows"),
        )
        self._classes = materialise_as_parquet(
            classes.withColumn("set_id", F.monotonically_increasing_id()),
            "shingle-classes",
        )
        sets = materialise_as_parquet(
            self._sets_of(self._screen(min_percent)), "shingle-sets"
        )
        self._join = SetSimilarityJoin(sets, min_percent, heavy_from)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each row.

        A group is a connected component of the similarity graph, and takes its first document's id.
        """
        return self._grouped_members.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            "group_size",
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping one row for the first document of each group."""
        is_first = F.expr("rank = first.rank AND tag = first.tag").alias("is_first")
        doc_counts = self._grouped_members.groupBy(*DOCUMENT_KEY, is_first).count()
        duplicates = materialise_as_parquet(
            doc_counts.where("count > 1 OR NOT is_first"), "near-duplicates"
        )
        keyed_docs = self._docs.keyed()
        deduplicated = join_documents(keyed_docs, duplicates, "left_anti")
        if not (duplicated_representatives := duplicates.where("is_first")).isEmpty():
            duplicate_rows = join_documents(
                keyed_docs, duplicated_representatives, "left_semi"
            )
            deduplicated = deduplicated.unionByName(
                duplicate_rows.dropDuplicates(DOCUMENT_KEY)
            )
        return self._docs.restore(deduplicated)

    def classes(self) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` for each row with a non-empty shingle set.

        Documents with identical sets form an equivalence class, which takes the first one's id.
        """
        classes = self._classes.select(
            "digest", "n_rows", F.col("first.doc_id").alias("class_id")
        )
        return join_summary(self._members, classes, "digest", "n_rows").select(
            "doc_id", "class_id"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of `classes`.

        The columns are ``class_id``, ``other_id``, ``n_common`` and ``n_union``. The number of
        pairs is quadratic in the size of a near-duplicate group; `groups` avoids enumerating them.
        """
        links = materialise_as_parquet(self._join.links(), "links")
        for side in ("a", "b"):
            representatives = self._classes.selectExpr(
                f"set_id AS {side}", f"first AS {side}_first"
            )
            links = join_lookup(links, representatives, side)
        return links.select(
            F.least("a_first", "b_first")["doc_id"].alias("class_id"),
            F.greatest("a_first", "b_first")["doc_id"].alias("other_id"),
            "n_common",
            "n_union",
        )

    def _summarise_documents(self) -> DataFrame:
        summarise = partial(
            _summarise_shingle_sets, width=self._width, screened=self._screened
        )
        schema = "digest binary, label bigint, size bigint, n_screened bigint"
        summary = apply_arrow_udf(summarise, schema, self._docs.text)
        return self._docs.keyed().select(
            *DOCUMENT_KEY, self._docs.doc_id.alias("doc_id"), summary
        )

    def _screen(self, min_percent: int) -> DataFrame:
        """Return candidate classes, pruning those with too many unshared shingles to match.

        One hash range is enough to prune most classes. Shingles in that range are counted across
        all documents and the rest are assumed to be shared, so there are no false negatives.
        """
        (n_screened,) = self._members.agg(F.sum("n_screened")).first()
        shared_shingles = find_records_with_shared_key(
            self._docs.rows.select(self._docs.text),
            partial(
                _build_screening_records, width=self._width, screened=self._screened
            ),
            "label bigint",
            n_screened or 0,
        )
        class_counts = self._classes.join(
            shared_shingles.groupBy("label").count(), "label", "left"
        )
        max_overlap = F.expr("size - n_screened + coalesce(count, 0)")
        candidates = class_counts.where(
            max_overlap >= min_required_overlap(F.col("size"), min_percent)
        )
        return materialise_as_parquet(
            candidates.select("first.rank", "first.tag", "set_id"), "screened-classes"
        )

    def _sets_of(self, classes: DataFrame) -> DataFrame:
        docs = join_documents(self._docs.keyed(), classes)
        texts = docs.select("set_id", self._docs.text.alias("text")).distinct()
        tokens = apply_arrow_udf(
            partial(_tokens, width=self._width), "tokens array<bigint>", F.col("text")
        )
        return texts.select("set_id", tokens)

    @cached_property
    def _grouped_members(self) -> DataFrame:
        """Each row with the ``first`` document of its group and the ``group_size``."""
        classes = self._classes.join(self._join.components(), "set_id", "left")
        classes = classes.where("component IS NOT NULL OR n_rows > 1")
        classes = classes.withColumn("component", F.coalesce("component", "set_id"))
        classes = materialise_as_parquet(classes, "grouped-classes")
        groups = classes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("n_rows").alias("group_size")
        )
        classes = join_summary(classes.drop("first"), groups, "component", "group_size")
        classes = classes.select("digest", "n_rows", "first", "group_size")
        members = join_summary(
            self._members.where("size > 0"), classes, "digest", "n_rows", "left"
        )
        members = members.unionByName(
            self._members.where("size = 0"), allowMissingColumns=True
        )
        first = F.coalesce("first", F.struct(*DOCUMENT_KEY, "doc_id"))
        return members.withColumns(
            {"first": first, "group_size": F.coalesce("group_size", F.lit(1))}
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first document of each group of near duplicates, as `ShingleJoin` defines them."""
    return ShingleJoin(docs, shingle_words, min_percent).representatives()


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = hash_words(RaggedArray.of_bytes(pc.ascii_lower(texts)))
    hashes, is_shingle = hash_word_windows(words, width)
    is_shingle[words.starts[words.lengths > 0]] = True
    shingles = RaggedArray(hashes, words.offsets).where(is_shingle)
    for doc_shingles in np.split(shingles.values, shingles.offsets[1:-1]):
        doc_shingles.sort()
    return shingles.where(is_run_start(shingles.values, shingles.owners))


def _fingerprint_sets(sets: RaggedArray) -> tuple[list[bytes], np.ndarray]:
    """Return each set's 128-bit digest, and a 64-bit prefix for where collisions are harmless."""
    digests = [
        xxhash.xxh3_128_digest(tokens) for tokens in to_byte_strings(sets.to_binary())
    ]
    return digests, np.frombuffer(b"".join(digests), np.int64)[::2]


def _summarise_shingle_sets(texts: pa.Array, width: int, screened: int) -> Columns:
    sets = _build_shingle_sets(texts, width)
    digests, labels = _fingerprint_sets(sets)
    n_screened = sets.where(sets.values <= screened).lengths
    return {
        "digest": digests,
        "label": labels,
        "size": sets.lengths,
        "n_screened": n_screened,
    }


def _build_screening_records(texts: pa.Array, width: int, screened: int) -> Records:
    sets = _build_shingle_sets(texts, width)
    _, labels = _fingerprint_sets(sets)
    shingles = sets.where(sets.values <= screened)
    return {"key": mixed(shingles.values), "label": np.repeat(labels, shingles.lengths)}


def _tokens(texts: pa.Array, width: int) -> Columns:
    sets = _build_shingle_sets(texts, width)
    return {"tokens": RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()}
