"""Resolve web captures that only say "not modified".

A crawler stores a page once and later only notes that it had not changed
(status 304). Each such revisit is matched to the latest earlier full response
of the same canonical URL; if its validators agree, it gets that response's
payload and headers, updated by those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.scratch import small, stored

#: Headers that describe the stored payload or the connection; a 304 never
#: changes them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

VALIDATORS = ("etag", "last-modified")


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, session or
    campaign parameters and closing slash, its host in lower case."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    plain = F.regexp_replace(plain, "(?i)(?<=[?&])(utm_[a-z]+|ref|sid|sessionid|phpsessid)=[^&]*(&|$)", "")
    plain = F.regexp_replace(plain, "[?&]+$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[wW]{3}\.)?([^/?]*)", 1))
    rest = F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    return F.concat(F.regexp_replace(host, ":(80|443)$", ""), F.regexp_replace(rest, r"/+(?=$|\?)", ""))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of equal ones the largest value counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(pairs["key"])
    return F.map_from_arrays(names, F.transform(names, lambda n: F.array_max(F.filter(pairs, lambda e: e["key"] == n)["value"])))


def _latest_full(captures: DataFrame, slice_seconds: int) -> DataFrame:
    """(record_id, source_id): each revisit and the full response before it.

    A URL's captures are cut into slices of time. Within a slice a window finds
    the response; where it has none yet, the last of the slices before it
    counts. So one task sees a slice, however often a URL was captured.
    """
    light = captures.select(
        "_key", "captured_at", "record_id", "_full", F.floor(F.unix_micros("captured_at") / (slice_seconds * 1_000_000)).alias("_slice")
    )
    full = F.when(F.col("_full"), F.struct("captured_at", "record_id"))
    slices = light.groupBy("_key", "_slice").agg(F.max(full).alias("_own"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_key", "_slice", F.max("_own").over(before).alias("_carried"))
    # Strictly earlier: a response of the same moment is none that the crawler could have held.
    within = Window.partitionBy("_key", "_slice").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        light.withColumn("_latest", F.max(full).over(within))
        .where("NOT _full")
        .join(slices, ["_key", "_slice"])
        .select("record_id", F.coalesce("_latest", "_carried")["record_id"].alias("source_id"))
    )


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """Revisits with the payload and headers of the response they stand for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (a map) and ``payload``; other columns are passed over. Returns
    ``record_id``, ``url``, ``captured_at``, ``source_id``, ``resolved``,
    ``headers`` and ``payload`` for every record with status 304. A revisit is
    resolved if there is an earlier response with status 200 and each validator
    that both have (``etag``, ``last-modified``) is equal, weak tags compared
    as strong ones. Otherwise, or with a NULL URL or time, it keeps its own
    headers and has no payload. Ids are unique. Of responses of the same moment
    the one with the larger id counts.
    """
    captures = captures.where("status IN (200, 304)").select(
        "record_id", "url", "captured_at", _lower_names(F.col("headers")).alias("headers"), "payload",
        canonical_url(F.col("url")).alias("_key"), (F.col("status") == 200).alias("_full"),
    )
    matches = stored(_latest_full(captures.where("_key IS NOT NULL AND captured_at IS NOT NULL"), slice_seconds))
    # Responses that no revisit stands for stay where they are.
    wanted = small(stored(matches.where("source_id IS NOT NULL").select("source_id").distinct()))
    sources = (
        captures.where("_full")
        .select(F.col("record_id").alias("source_id"), F.col("headers").alias("_stored"), F.col("payload").alias("_payload"))
        .join(wanted, "source_id", "left_semi")
    )
    agrees = F.lit(True)
    for name in VALIDATORS:
        ours, theirs = (F.regexp_replace(F.try_element_at(h, F.lit(name)), "^W/", "") for h in (F.col("headers"), F.col("_stored")))
        agrees = agrees & F.coalesce(ours == theirs, F.lit(True))
    own = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    changes = F.map_filter(own, lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter(F.coalesce("_stored", F.create_map().cast("map<string,string>")), lambda k, _: ~F.map_contains_key(changes, k))
    revisits = stored(captures.where("NOT _full").select("record_id", "url", "captured_at", "headers").join(matches, "record_id", "left"))
    # Revisits without an earlier response would all meet under NULL in the join.
    alone = revisits.where("source_id IS NULL")
    return (
        revisits.join(sources, "source_id")
        .unionByName(alone, allowMissingColumns=True)
        .withColumn("resolved", F.col("source_id").isNotNull() & agrees)
        .select(
            "record_id",
            "url",
            "captured_at",
            "source_id",
            "resolved",
            F.when(F.col("resolved"), F.map_concat(kept, changes)).otherwise(own).alias("headers"),
            F.when(F.col("resolved"), F.col("_payload")).alias("payload"),
        )
    )
