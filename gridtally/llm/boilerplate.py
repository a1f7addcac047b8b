"""Dropping the lines that recur across a site's pages, with built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.frames import AliasedTable
from gridtally.operators.skew import join_lookup, join_summary
from gridtally.sources.scratch import checkpoint_dataframe, materialise_as_parquet

# A site's boilerplate is filed in this many buckets, so that a line is compared with little of it.
_NUM_BUCKETS = 256


def drop_boilerplate_lines(
    pages: DataFrame, site: str = "host", max_share: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Remove from each ``text`` the lines that more than ``max_share`` of its site's pages have.

    A line must also be on ``min_pages`` pages, which protects small sites. Lines are compared by a
    64-bit hash, without the spaces, tabs and carriage returns around them. Blank lines stay, and so
    does a line at exactly the share. Every row is returned with ``n_lines`` and ``n_dropped``.

    A site's rows with the same text count as one page, so that repeated rows and exact copies do
    not turn their own content into boilerplate. Rows with a null site or text belong to no site
    and stay as they are. Null and empty texts have no lines. No rows give no rows.

    Only hashes are shuffled to count, and all counting is partial first. A site's boilerplate has
    at most its mean number of lines per page over ``max_share``, however many pages it has. Where
    that of all sites is too much to broadcast, pages are shuffled to it. Large sites are then split
    over all tasks, with or without boilerplate, and so are the rows without a site.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    carried = AliasedTable(pages)
    lines = F.when(carried.text != "", F.split(carried.text, "\n")).otherwise(F.array())
    rows = carried.rows.withColumns(
        {"site": carried[site].cast("string"), "lines": lines}
    )

    digests = F.array_distinct(F.array_compact(F.transform("lines", _hash_line)))
    hashed = rows.where(F.isnotnull("site") & carried.text.isNotNull()).select(
        "site", F.xxhash64(carried.text).alias("page"), digests.alias("digests")
    )
    distinct = materialise_as_parquet(hashed.distinct().drop("page"), "page-lines")
    boilerplate = checkpoint_dataframe(
        _find_boilerplate_digests(distinct, max_share, min_pages)
    )

    def is_content(line: Column) -> Column:
        digest = _hash_line(line)
        listed = F.array_contains(F.col("boilerplate")[_bucket_id(digest)], digest)
        return ~F.coalesce(listed, F.lit(False))

    rows = join_lookup(rows, boilerplate, "site", "left")
    rows = rows.withColumn("content", F.filter("lines", is_content))
    n_dropped = (F.size("lines") - F.size("content")).cast("long")
    return carried.restore(
        rows,
        text=F.when(n_dropped > 0, F.array_join("content", "\n")).otherwise(
            carried.text
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=n_dropped,
    )


def _find_boilerplate_digests(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Per site that has any, its ``boilerplate`` digests by bucket."""
    sites = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    lines = pages.select("site", F.explode("digests").alias("digest"))
    counts = lines.groupBy("site", "digest").count().where(F.col("count") >= min_pages)
    recurring = join_summary(counts, sites, "site", "n_pages")
    return (
        recurring.where(F.col("count") / F.col("n_pages") > max_share)
        .groupBy("site", _bucket_id(F.col("digest")).alias("bucket"))
        .agg(F.collect_list("digest").alias("digests"))
        .groupBy("site")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "digests"))).alias(
                "boilerplate"
            )
        )
    )


def _hash_line(line: Column) -> Column:
    """Null for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _bucket_id(digest: Column) -> Column:
    return F.pmod(digest, F.lit(_NUM_BUCKETS))
