"""Block and allow verdicts for URLs from rules and from an exact filter of listed hosts.

The host list is a cascade of Bloom filters.  The first level holds the listed
hosts; the second the unlisted ones that the first mistakes for listed; the
third the listed ones that the second mistakes in turn, and so on until nothing
is mistaken.  As the levels are built over every host that occurs and all its
parent domains, the answer is exact for all of them, and no page is joined with
anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.shingles import mix
from stratus.llm.tables import store

# Host and path prefix of each rule, with its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Host name parts that mark a server of a kind that block lists usually hold.
BLOCKED_PARTS = {
    "adverts and trackers": "ad ads adserver adservice adtrack advert adverts analytics banner banners beacon click pixel telemetry track tracker tracking",
    "gambling": "bet bets betting bingo casino casinos gamble gambling jackpot lottery lotto poker roulette slots sportsbook wager",
    "medicines": "cialis meds pill pills steroids viagra",
    "adult": "adult adults erotic erotica escort escorts hentai nude nudes porn porno sex sexcam xxx",
    "spam and fraud": "backlinks botnet keygen linkfarm malware phishing scam scams spam spammer spyware warez",
}
# Longest possible host name; longer text has no parent domains.
LONGEST_NAME = 253
HASHES = 5
BITS_PER_KEY = 10
# Most listed hosts in one cascade; a longer list is dealt over several.
KEYS_PER_CASCADE = 20_000_000


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        of_host, slash, rest = rule.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _places(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    for j in range(HASHES):
        yield (mix(keys, 16 + level * HASHES + j) % np.uint64(bits)).astype(np.int64)


def _holds(level: np.ndarray, depth: int, keys: np.ndarray) -> np.ndarray:
    out = np.ones(len(keys), bool)
    for place in _places(keys, depth, len(level) * 64):
        out &= (level[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
    return out


def _build_level(keys: DataFrame, depth: int) -> np.ndarray | None:
    """Bloom filter of the hashes in ``keys`` as 64-bit words; ``None`` if there are none."""
    n = keys.count()
    if not n:
        return None
    words = n * BITS_PER_KEY // 64 + 1

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            place = np.concatenate(list(_places(frame["key"].to_numpy().view(np.uint64), depth, words * 64)))
            yield pd.DataFrame({"word": place >> 6, "bits": (np.uint64(1) << (place & 63).astype(np.uint64)).view(np.int64)})

    marked = keys.mapInPandas(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    level = np.zeros(words, np.uint64)
    level[marked["word"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64).view(np.uint64)
    return level


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Levels that tell the listed from the unlisted among all rows of ``keys`` (``key`` long, ``listed``)."""
    levels: list[np.ndarray] = []
    inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
    while (level := _build_level(inside, len(levels))) is not None:
        depth = len(levels)
        levels.append(level)

        def mistaken(frames: Iterator[pd.DataFrame], level=level, depth=depth) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield frame[_holds(level, depth, frame["key"].to_numpy().view(np.uint64))]

        inside, outside = store(outside.mapInPandas(mistaken, "key long"), "mistaken-hosts"), inside
    return levels


def in_cascade(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the depth at which the levels stop holding it decides."""
    depth, going = np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
    for i, level in enumerate(levels):
        going &= _holds(level, i, keys)
        depth += going
    return depth % 2 == 1


def domains_of(host: Column) -> Column:
    """The name in ``host``, without user and port, and all its parent domains."""
    name = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    labels = F.split(name, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    return F.when(F.length(name) <= LONGEST_NAME, domains).otherwise(F.array(name))


def listed_hosts(hosts: DataFrame, block_list: DataFrame | None = None) -> DataFrame:
    """Mark each row of ``hosts`` (``host``, unique) that ``block_list`` (``host``) holds.

    Without a list, a name part that tells the kind of server decides.
    """
    if block_list is None:
        parts = F.array(*map(F.lit, " ".join(BLOCKED_PARTS.values()).split()))
        return hosts.withColumn("listed", F.arrays_overlap(F.split("host", "[.-]"), parts))
    names = block_list.select(F.lower(F.btrim("host", F.lit("*. \t\r\n"))).alias("host")).where("host <> ''").distinct()
    return hosts.join(names.withColumn("listed", F.lit(True)), "host", "left").fillna(False, ["listed"])


def _listed(pages: DataFrame, levels: list[np.ndarray]):
    """A column function that tells whether ``levels`` hold any of a row's hashes."""
    shared = pages.sparkSession.sparkContext.broadcast(levels)

    @F.arrow_udf("boolean")
    def any_listed(keys: pa.Array) -> pa.Array:
        lengths = keys.value_lengths().to_numpy(zero_copy_only=False)
        found = in_cascade(shared.value, keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
        return pa.array(np.logical_or.reduceat(found, np.cumsum(lengths) - lengths) if len(keys) else found)

    return any_listed


def judge_urls(pages: DataFrame, url_col: str = "url", rules: dict[str, str] | None = None, block_list: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest fitting rule decides; without one, a host is blocked if it or a
    parent domain is in ``block_list`` (``host``, of any length), and any other
    allowed.  Without a list, hosts named after adverts, tracking, gambling,
    medicines, adult content, spam or fraud are blocked.  A null URL or one
    without ``://`` has an empty host and path and is allowed.  Columns of these
    four names are replaced; repeated rows stay.  Two hosts are confused only if
    their 64-bit hashes agree.
    """
    rules = RULES if rules is None else rules
    url = F.col(url_col)
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url)}).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = pages.select("host").distinct().select(F.explode(domains_of(F.col("host"))).alias("host")).distinct()
    # A name and its parents share the last two labels, so they go to one cascade; a single label goes to all.
    zone = lambda name: F.shiftright(F.xxhash64(F.substring_index(name, ".", -2)), 20)
    hosts = listed_hosts(hosts, block_list).select(F.xxhash64("host").alias("key"), F.when(F.contains("host", F.lit(".")), zone(F.col("host"))).alias("zone"), "listed")
    hosts = store(hosts, "hosts")
    parts = hosts.where("listed").count() // KEYS_PER_CASCADE + 1
    domains = domains_of(F.col("host"))
    part = F.pmod(zone(F.get(domains, F.lit(0))), F.lit(parts))
    judged = []
    for i in range(parts):
        own = hosts.where(F.col("zone").isNull() | (F.pmod("zone", F.lit(parts)) == i))
        listed = _listed(pages, build_cascade(own))(F.transform(domains, lambda x: F.xxhash64(x)))
        judged.append((pages.where(part == i) if parts > 1 else pages).withColumn("verdict", listed))
    by_rule = reduce(lambda other, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(other), rules, F.when(F.col("verdict"), "block").otherwise("allow"))
    return reduce(DataFrame.unionByName, judged).withColumn("verdict", by_rule)
