"""Allow and block lists for URLs: a blocked Bloom filter before an exact hash join.

A listed URL is a host with a path prefix and covers all subdomains and longer
paths.  Each page's URL is looked up under every host suffix of as many labels
and every path prefix of as many characters as the list has.  Most of these keys are unlisted; a Bloom filter whose
words are joined by broadcast drops them where they are made, and an exact join
with the list removes what passed it by chance.  All steps are SQL expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspace.session import checkpoint_dir

#: Most 64-bit words of the filter, and so the most rows broadcast for it.
MAX_WORDS = 1 << 20
KEYS_PER_WORD = 6
PROBES = 4


def url_part(url: Column, part: int) -> Column:
    """Host (1, A-Z lower-cased) or path (2) of a URL; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", part)
    return F.translate(found, ascii_uppercase, ascii_lowercase) if part == 1 else found


def with_filter_bits(keys: DataFrame, words: int) -> DataFrame:
    """Adds the filter word a key belongs to and the bits it sets there."""
    hashed = F.xxhash64("key")
    bits = F.lit(0).cast("long")
    for probe in range(PROBES):
        at = F.shiftrightunsigned(hashed, 40 + 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return keys.withColumn("word", F.pmod(hashed, F.lit(words))).withColumn("bits", bits)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for every page's url.

    ``rules`` holds host, path (a prefix, starting with /) and verdict.  Of
    the rules that fit a url the longest wins, then the one with the longer
    host; urls without one get ``default``.  Returns page_id, host, path, rule
    (host and path of the rule, or null) and verdict, one row per input row.

    Null urls and urls without ``://`` have an empty host and path and fit no
    rule.  Rules with nulls are ignored, of rules that repeat a host and path
    the verdict first by alphabet holds.  Extra columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    listed = rules.filter("host is not null and path is not null and verdict is not null").groupBy(
        F.concat("host", "path").alias("key"), F.length("host").alias("host_size")).agg(
        F.min("verdict").alias("verdict"), F.max(F.size(F.split("host", r"\."))).alias("labels"))
    sizes = rules.select(F.length("path")).filter("length(path) is not null").distinct().collect()
    n_listed, most_labels = listed.agg(F.count("*"), F.max("labels")).first()
    words = max(1, min(MAX_WORDS, -(-n_listed // KEYS_PER_WORD)))
    bloom = with_filter_bits(listed.select("key"), words).groupBy("word").agg(F.bit_or("bits").alias("held"))

    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                        url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path")).checkpoint()
    # Only suffixes with as many labels as a listed host can match, however long the host is.
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, (most_labels or 1) + 1))))
    prefixes = F.array_compact(F.array(*(
        F.when(F.length("path") >= size, F.substring("path", 1, size)) for (size,) in sizes))) if sizes else F.array().cast("array<string>")
    keys = urls.select("row", "path", F.explode_outer(suffixes).alias("suffix"), prefixes.alias("prefixes")).select(
        "row", "suffix", F.explode_outer("prefixes").alias("prefix")).filter("prefix is not null").select(
        "row", F.concat("suffix", "prefix").alias("key"), F.length("suffix").alias("host_size"))
    possible = with_filter_bits(keys, words).join(F.broadcast(bloom), "word").filter(
        F.col("held").bitwiseAND(F.col("bits")) == F.col("bits")).select("row", "key", "host_size")
    fitting = possible.join(listed.drop("labels"), ["key", "host_size"]).groupBy("row").agg(
        F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), "host_size")).alias("best"))
    return urls.join(fitting, "row", "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
