"""URL filtering with curated allowlists and blocklists, falling back to association rules mined from labels."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.llm.frames import settle
from heatwise.operators.joins import lookup_join, semi_join
from heatwise.session import repartition_across_cores

ALLOW, BLOCK = "allow", "block"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host() -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased. Empty if absent."""
    return F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``). Empty if absent."""
    return _url_part(2)


def url_tokens() -> Column:
    """Extract a URL's distinct lowercase alphabetic tokens, prefixed with their component, e.g. ``host:casino``."""

    def extract_tokens(component: str, group: int) -> Column:
        words = F.regexp_extract_all(F.lower(_url_part(group)), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def create_rule_table(
    spark: SparkSession, entries: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` rules. Read long lists from files instead."""
    entries_array = F.lit([list(entry) for entry in entries]).cast(
        "array<array<string>>"
    )
    entries_df = spark.range(1, numPartitions=1).select(
        F.explode(entries_array).alias("entry")
    )
    return entries_df.selectExpr(
        "entry[0] AS verdict", "entry[1] AS host", "entry[2] AS path"
    )


def weak_labels(
    pages: DataFrame, listed_rules: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Weakly label a crawl: a ``url`` is ``blocked`` if the listed rules block it or its host contains a seed word."""
    urls = pages.select(_page_key().alias("page"), "url")
    seed_tokens = F.lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    is_blocked = F.col("listed.verdict").eqNullSafe(BLOCK) | F.arrays_overlap(
        url_tokens(), seed_tokens
    )
    return urls.join(_match_listed_rules(urls, listed_rules), "page", "left").select(
        "url", is_blocked.alias("blocked")
    )


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds and size limits for association rule mining.

    Attributes:
        min_support: Minimum fraction of all labelled URLs that contain the tokens and are blocked.
        min_urls: Minimum number of such URLs.
        min_confidence: Minimum fraction of blocked URLs among the labelled URLs that contain the tokens.
        max_tokens: Maximum tokens per rule.
        transaction_tokens: Maximum tokens per transaction, as FP-growth enumerates every subset of a frequent itemset.
            Longer URLs are split into transactions covering all combinations, so this affects cost but not the rules.
    """

    min_support: float = 0.002
    min_urls: int = 2
    min_confidence: float = 0.95
    max_tokens: int = 3
    transaction_tokens: int = 10

    def __post_init__(self) -> None:
        if not (
            0 < self.min_support <= 1 <= self.min_urls
            and 1 <= self.max_tokens <= self.transaction_tokens
        ):
            raise ValueError(f"Not a valid mining: {self}")


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules (sorted ``tokens``, ``support`` and ``confidence``) from rows of ``url`` and ``blocked``.

    Itemsets are counted over whole URLs, regardless of token distance. A rule that is a superset of another is
    dropped. Null labels are ignored, duplicate rows each count, and input without labels yields no rules.
    """
    tokenized = labelled_urls.filter(F.col("blocked").isNotNull()).select(
        url_tokens().alias("held"), "blocked"
    )
    urls = settle(tokenized.withColumn("url_no", F.monotonically_increasing_id()))
    n_urls = urls.count()
    min_count = max(config.min_urls, math.ceil(config.min_support * n_urls))
    is_confident = F.col("confidence") >= config.min_confidence

    postings = urls.select("url_no", "blocked", F.explode("held").alias("token"))
    singletons = settle(
        _filter_by_support(postings.withColumn("tokens", F.array("token")), min_count)
    )
    # Each token of a multi-token rule must meet minimum support without being a rule on its own.
    candidate_tokens = singletons.filter(~is_confident).select(
        F.explode("tokens").alias("token")
    )
    candidate_postings = semi_join(
        postings.filter("blocked"), candidate_tokens, ["token"], spread_by=["url_no"]
    )
    baskets = settle(
        candidate_postings.groupBy("url_no").agg(
            F.sort_array(F.collect_list("token")).alias("held")
        )
    )
    itemsets = _filter_by_support(
        _match_token_rules(urls, _candidate_itemsets(baskets, min_count, config)),
        min_count,
    )

    rules = singletons.unionByName(itemsets).filter(is_confident)
    return _drop_redundant_rules(
        settle(
            rules.select(
                "tokens", (F.col("hits") / n_urls).alias("support"), "confidence"
            )
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each input row.

    A listed rule matches its host and all subdomains by path prefix. The longest match wins; ties go to the longer
    host, then to a block. If none matches, a URL is blocked when it contains all tokens of a mined rule.
    ``mined_rule`` is the mined match with the highest confidence. A null URL, or one without ``://``, has an empty
    host and path and no tokens. Null and duplicate ids are preserved, empty input yields empty output, and other
    columns are ignored.
    """
    urls = pages.select(_page_key().alias("page"), "url")
    matches = _match_token_rules(
        urls.select("page", url_tokens().alias("held")), mined_rules
    )
    best_matches = matches.groupBy("page").agg(
        F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    )
    mined_verdict = F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return (
        urls.join(_match_listed_rules(urls, listed_rules), "page", "left")
        .join(best_matches, "page", "left")
        .select(
            "page.page_id",
            "url",
            url_host().alias("host"),
            url_path().alias("path"),
            "listed.rule",
            F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
            F.array_join("mined.tokens", " ").alias("mined_rule"),
        )
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the highest-priority listed rule for each matching ``page``, joining on host suffixes."""
    valid_rules = listed_rules.dropna(subset=["verdict", "host"]).fillna({"path": ""})
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("reach"),
        "verdict",
        rule.alias("rule"),
    )
    rules = valid_rules.select(
        F.col("host").alias("suffix"), "path", priority.alias("listed")
    )
    max_depth = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)])
    )
    url_parts = urls.select(
        "page",
        url_host().alias("host"),
        url_path().alias("url_path"),
        F.hash("page").alias("lot"),
    )
    candidates = lookup_join(
        url_parts.withColumn("suffix", F.explode(suffixes)),
        rules,
        ["suffix"],
        spread_by=["lot"],
    )
    return (
        candidates.filter(F.startswith("url_path", "path"))
        .groupBy("page")
        .agg(F.max("listed").alias("listed"))
    )


def _filter_by_support(matches: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets that match at least ``min_count`` blocked URLs, with their ``hits`` and ``confidence``."""
    blocked_count = F.count_if("blocked")
    counts = matches.groupBy("tokens").agg(
        blocked_count.alias("hits"), (blocked_count / F.count("*")).alias("confidence")
    )
    return counts.filter(F.col("hits") >= min_count)


def _candidate_itemsets(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig
) -> DataFrame:
    """Return all itemsets of 2 to ``max_tokens`` sorted ``tokens`` that occur in at least ``min_count`` baskets.

    Rarer itemsets may be included: a basket's transactions can overlap, so FP-growth's counts are only upper bounds.
    """
    transactions = _build_transactions(
        repartition_across_cores(baskets, "url_no"), config
    )
    min_support = min(1.0, (min_count - 0.5) / max(transactions.count(), 1))
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=n_partitions)
        .fit(transactions)
        .freqItemsets
    )
    candidates = frequent_itemsets.filter(F.size("items").between(2, config.max_tokens))
    return settle(candidates.select(F.sort_array("items").alias("tokens")))


def _build_transactions(baskets: DataFrame, config: RuleMiningConfig) -> DataFrame:
    """Build ``items`` transactions so that any ``max_tokens`` tokens of a basket co-occur in at least one.

    A short basket is one transaction. A long one is split into blocks and yields every union of ``max_tokens`` blocks.
    """
    basket_size = F.size("held")
    max_items = config.transaction_tokens
    width = F.when(basket_size <= max_items, max_items).otherwise(
        max_items // config.max_tokens
    )
    n_blocks = F.greatest(
        F.ceil(basket_size / width).cast("int"), F.lit(config.max_tokens)
    )
    unions = baskets.select(
        "held", F.lit(0).alias("block"), F.array().cast("array<string>").alias("items")
    )
    for n_remaining in reversed(range(config.max_tokens)):
        unions = unions.withColumn(
            "block", F.explode(F.sequence(F.col("block") + 1, n_blocks - n_remaining))
        )
        unions = unions.withColumn(
            "items",
            F.concat("items", F.slice("held", (F.col("block") - 1) * width + 1, width)),
        )
    return unions.select("items")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a strict superset of another rule's."""
    itemsets = rules.select("tokens")
    supersets = _match_token_rules(itemsets.toDF("held"), itemsets).filter(
        F.size("held") > F.size("tokens")
    )
    return settle(
        rules.join(
            supersets.select(F.col("held").alias("tokens")), "tokens", "left_anti"
        )
    )


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``held`` array.

    The inverted index keys each rule by a single token, the one that appears in the fewest rules.
    """
    postings = rules.select(
        F.explode("tokens").alias("token"), F.struct("*").alias("rule")
    )
    with_counts = postings.join(postings.groupBy("token").count(), "token")
    index = with_counts.groupBy("rule").agg(
        F.min_by("token", F.struct("count", "token")).alias("token")
    )
    probes = df.withColumn("lot", F.hash("*")).withColumn("token", F.explode("held"))
    candidates = lookup_join(
        probes, index.select("token", "rule.*"), ["token"], spread_by=["lot"]
    )
    return candidates.filter(F.size(F.array_except("tokens", "held")) == 0)


def _page_key() -> Column:
    """Build a join key from the page id and URL hash, so a URL shared by many pages does not become a hot key."""
    return F.struct("page_id", F.xxhash64("url").alias("url_hash"))


def _url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL_PARTS, group
    )
