"""Allow or block URLs using site rules and a blocklist of individual pages, both of any size.

Rules and blocklist entries are indexed by a canonical key. A blocked Bloom filter on those keys
rules out most URLs without a shuffle. Only possible hits go through an exact hash join with the
entries, which removes the false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.bloom import MAX_BYTES, BloomFilter
from lauter.llm.corpus import explode_salts
from lauter.llm.words import make_list_array, lengths_to_offsets
from lauter.sources.scratch import materialize

# Query parameters used only to track the traffic source.
TRACKING_PARAMETER = r"(?i)\A(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column | str) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lowercase.

    The result is an empty string if there is no match.
    """
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical URL, such as ``//example.org/a?b=1``, or null if there is no host.

    Strips the scheme, user info, ``www.``, default port, repeated and trailing slashes, fragment
    and tracking parameters, and sorts the remaining parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"\A([^@]*+@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        host != "", F.concat_ws("?", F.concat(F.lit("//"), host, path), query)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, listed) for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches URLs on its
    host or any subdomain by path prefix. The longest matching rule applies, and block wins ties.
    If no rule matches, a page is blocked when its canonical URL equals that of a ``url`` in
    ``blocklist``, and allowed otherwise.

    A null or malformed URL has an empty host and path and is allowed. Duplicate pages are
    preserved. Entries with nulls and any extra columns are ignored.
    """
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"), "path", "verdict"
    ).dropna()
    entries = rules.select(F.concat("host", "path").alias("key"), "verdict")
    if blocklist is not None:
        entries = entries.union(blocklist.select(canonical_url("url"), F.lit(None)))
    entries_by_key = entries.dropna(subset="key").groupBy("key")
    entries = materialize(entries_by_key.agg(F.max("verdict").alias("verdict")))
    bloom = BloomFilter.of(entries.select(F.xxhash64("key")), filter_bytes)

    page_columns = ["page_id", "host", "path"]
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "url",
    )
    keys = F.array_compact(
        F.array_append(_candidate_rule_keys(rules), canonical_url("url"))
    )
    with_keys = parsed.select(*page_columns, keys.alias("keys"))
    prefiltered = materialize(
        with_keys.withColumn("keys", _apply_bloom_filter(F.col("keys"), bloom))
    )

    is_rule = F.col("verdict").isNotNull()
    rule_priority = F.struct(F.length("key"), "verdict", "key")
    probes = prefiltered.select("*", F.posexplode("keys").alias("place", "sought"))
    lookup_results = (
        probes.join(entries, F.col("sought") == F.col("key"), "left")
        .groupBy(*page_columns, "keys")
        .agg(
            F.max(F.when(is_rule, rule_priority)).alias("best"),
            F.bool_or(F.col("key").isNotNull() & ~is_rule).alias("listed"),
            F.count_if(F.col("place") == 0).alias("n_copies"),
        )
        .select(*page_columns, "best", "listed", explode_salts("n_copies"))
    )
    bloom_misses = prefiltered.filter(F.size("keys") == 0).select(
        *page_columns, F.lit(False).alias("listed")
    )
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return lookup_results.unionByName(bloom_misses, allowMissingColumns=True).select(
        *page_columns,
        F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", blocklist_verdict).alias("verdict"),
        "listed",
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build lookup keys from ``host`` and ``path`` for the depths and path lengths in ``rules``."""
    max_host_depth, path_lengths = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    host, path = F.col("host"), F.col("path")
    domains = F.array(
        *(F.substring_index(host, ".", -n) for n in range(1, (max_host_depth or 1) + 1))
    )
    prefixes = F.transform(
        F.lit(sorted(path_lengths) or [0]), lambda length: F.left(path, length)
    )
    keys = F.transform(
        domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))
    )
    return F.filter(F.array_distinct(F.flatten(keys)), lambda key: key.rlike(r"\A[^/]"))


def _apply_bloom_filter(keys: Column, bloom: BloomFilter) -> Column:
    """Return the keys that pass the Bloom filter. Only their hashes leave the JVM."""

    @F.arrow_udf("array<boolean>")
    def might_contain(hashes: pa.Array) -> pa.Array:
        flat_hashes = hashes.flatten().to_numpy()
        is_hit = np.zeros(len(flat_hashes), bool)
        is_hit[bloom.possible_hits(flat_hashes)] = True
        return make_list_array(
            lengths_to_offsets(hashes.value_lengths().to_numpy()), is_hit
        )

    hit_mask = might_contain(F.transform(keys, lambda key: F.xxhash64(key)))
    return F.array_compact(
        F.zip_with(keys, hit_mask, lambda key, is_hit: F.when(is_hit, key))
    )
