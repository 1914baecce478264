"""New links named by their slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.operators.links import DEFAULT_LIFETIME_MS, NO_CODE, add_links, claim_codes, short_url
from linkstats.operators.slugs import ERR_URL

#: New links are numbered within so many groups of URLs.
_GROUPS = 4096


def slug_link_outcomes(links: DataFrame, slugs: DataFrame, domain: str, as_of: int, seed: int = 0) -> DataFrame:
    """One link per row of ``slugs`` (as :func:`linkstats.operators.slugs.generate_slugs` returns them).

    A URL's code is its slug if no link of ``domain`` has ever had it; of several
    URLs with one slug the first by code points gets it.  All others,
    those without a slug among them, get a drawn code (method ``fallback``).  Slugs are settled
    first, and only for those left over are codes drawn.  An invalid URL gets no link.

    Output ``url, success, method, slug, short_code, hash, short_url, expires_at, error``.
    """
    invalid = F.coalesce(F.col("error") == ERR_URL, F.lit(False))
    asked = F.when(F.col("success"), F.col("slug"))
    rows = slugs.select(
        F.col("url").alias("seq"),
        F.lit(domain).alias("domain"),
        asked.alias("asked"),
        F.when(~invalid, F.when(asked.isNull(), 1).otherwise(0)).alias("attempt"),
        F.col("method").alias("found_by"),
    )
    claimed = claim_codes(rows, links, seed=seed, fallback=True)
    named = F.col("success") & (F.col("attempt") == 0)
    error = F.when(F.col("attempt").isNull(), F.lit(ERR_URL)).when(~F.col("success"), F.lit(NO_CODE))
    return claimed.select(
        F.col("seq").alias("url"),
        "success",
        F.when(named, F.col("found_by")).when(F.col("success"), "fallback").alias("method"),
        F.when(named, F.col("asked")).alias("slug"),
        "short_code",
        "hash",
        short_url().alias("short_url"),
        F.when(F.col("success"), F.lit(as_of + DEFAULT_LIFETIME_MS)).alias("expires_at"),
        error.alias("error"),
    )


def apply_slug_links(links: DataFrame, outcomes: DataFrame, domain: str, as_of: int) -> DataFrame:
    """The links plus one for each successful outcome, without an owner."""
    made = outcomes.where("success").withColumn("_group", F.pmod(F.xxhash64("url"), F.lit(_GROUPS)))
    sizes = made.groupBy("_group").agg(F.count("*").alias("_size"))
    # A window over one row per group, whatever the number of links.
    before = sizes.select("_group", (F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("url"))
    added = made.join(before, "_group").withColumns({
        "number": F.col("_before") + place,
        "domain": F.lit(domain),
        "user_id": F.lit(None).cast("string"),
        "attribute": F.lit(None).cast("string"),
    })
    return add_links(links, added, as_of)


def create_slug_links(links: DataFrame, slugs: DataFrame, domain: str, as_of: int, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Create links named by their slugs; returns ``(new_links, outcomes)``."""
    outcomes = slug_link_outcomes(links, slugs, domain, as_of, seed)
    return apply_slug_links(links, outcomes, domain, as_of), outcomes
