"""Verdicts on page addresses from host rules and a list of addresses.

Rules for hosts and paths come first. Any other address is blocked if it is on
the list. A blocked Bloom filter of the listed addresses, a table of 256-bit
blocks, lets through what may be on it, and an exact join with the list
removes the false positives; most addresses are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrimonia.llm.storage import kept

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = 4
ADDRESSES_IN_BLOCK = 16
MOST_BLOCKS = 1 << 18  # at most about 20 MB in each executor
#: Query parameters that name a visit and not a page.
VISIT = "^(utm_[a-z]*|ref|gclid|fbclid)="


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, its subdomains, and paths with this beginning."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def url_part(url: Column, group: int) -> Column:
    """Host (1), path (2) or query (3) of an address, else an empty text."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)\??([^#]*)", group)
    return F.coalesce(found, F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(url_part(url, 1), UPPER, LOWER)


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page: no scheme, default port,
    ``www.``, closing slash, fragment or visit parameters, and the other
    parameters in order. Null without a host."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_part(url, 2), "/+$", "")
    params = F.array_sort(F.filter(F.split(url_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(VISIT)))
    query = F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(params, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, path, query))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def block_of(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks))


def bits_of(address: Column) -> list[Column]:
    """One bit in each of a block's four 64-bit words."""
    spread = F.xxhash64(address, F.lit("bits"))
    return [one_bit(F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63)) for i in range(WORDS)]


def one_bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter: a row for each block that has addresses."""
    words = [F.bit_or(bit).alias(f"word{i}") for i, bit in enumerate(bits_of(F.col("address")))]
    return listed.groupBy(block_of(F.col("address"), blocks).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for
    each row of ``pages``.

    The longest fitting rule decides. Without one, an address whose canonical
    spelling is in the column ``url`` of ``listed`` is blocked and any other
    allowed; ``listed`` is null where a rule decided. A null address, or one
    without ``://``, has an empty host and path, fits no rule and is allowed.
    Repeated rows are judged alike. Either table may be empty. The filter has
    at most ``MOST_BLOCKS`` blocks; a longer list only lets more addresses
    through to the join.
    """
    addresses = kept(listed.select(canonical_url(F.col("url")).alias("address")).where("address IS NOT NULL").distinct())
    blocks = min(MOST_BLOCKS, 1 + addresses.count() // ADDRESSES_IN_BLOCK)
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), url_part(url, 2).alias("path"), canonical_url(url).alias("address"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    free = ruled.withColumn("block", F.when(F.col("found").isNull(), block_of(F.col("address"), blocks)))
    probed = free.join(F.broadcast(bloom_blocks(addresses, blocks)), "block", "left")
    hit = F.lit(True)
    for i, bit in enumerate(bits_of(F.col("address"))):
        hit = hit & (F.col(f"word{i}").bitwiseAND(bit) != 0)
    probed = probed.withColumn("possible", F.coalesce(hit, F.lit(False)))
    columns = ["page_id", "host", "path", "found"]
    never = F.when(F.col("found").isNull(), F.lit(False)).alias("listed")
    passed = probed.where(~F.col("possible")).select(*columns, never)
    exact = probed.where("possible").join(addresses.withColumn("on_list", F.lit(True)), "address", "left")
    exact = exact.select(*columns, F.coalesce("on_list", F.lit(False)).alias("listed"))
    verdict = F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return passed.union(exact).select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "listed")
