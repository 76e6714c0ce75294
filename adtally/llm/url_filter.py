"""Allow or block URLs using association rules mined from labelled examples."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.associations import RuleThresholds, mine_class_rules
from adtally.llm.columns import url_host, url_path, url_query
from adtally.llm.corpus import Corpus
from adtally.llm.frames import with_struct_fields, with_lookup_results
from adtally.operators.skew import is_broadcastable
from adtally.session import get_shuffle_partitions
from adtally.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

MIN_SUPPORT = 0.002
MIN_EXAMPLES = 10
MIN_CONFIDENCE = 0.8


class SiteRule(NamedTuple):
    """An allow/block rule matching a host, including its subdomains, and a path prefix."""

    host: str
    path: str
    verdict: str


# Manually defined rules, which take precedence over mined rules.
SITE_RULES = (
    SiteRule("net", "/", BLOCK),
    SiteRule("example.net", "/en/", ALLOW),
    SiteRule("example.com", "/de/", BLOCK),
    SiteRule("org", "/fr/", ALLOW),
)


def url_tokens() -> Column:
    """Return the distinct lowercase tokens of ``url``, prefixed by component: ``host:casino``."""

    def tokenize_component(name: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    components = {"host": url_host(), "path": url_path(), "query": url_query()}
    return F.array_distinct(
        F.concat(*[tokenize_component(name, col) for name, col in components.items()])
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_examples: int = MIN_EXAMPLES,
    rule_tokens: int | None = None,
) -> DataFrame:
    """Mine ``tokens, verdict, confidence, support`` rules from all ``url, verdict`` rows.

    A rule combines any number of tokens from any URL component, capped at ``rule_tokens`` if set.
    It must correctly classify at least a ``min_support`` fraction of the examples and at least
    ``min_examples`` examples, with a confidence of at least ``min_confidence``. A rule is pruned
    if it does not improve on the same rule with one token removed. Each rule is indexed by its
    rarest token, ``index_token``; ``index_share`` is the fraction of examples containing that token.
    Examples are deduplicated, and those without tokens or a verdict are ignored.
    """
    tokenized = (
        examples.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
        .withColumns({"example": F.xxhash64("url", "verdict"), "tokens": url_tokens()})
        .filter(F.size("tokens") > 0)
    )
    thresholds = RuleThresholds(min_support, min_examples, min_confidence, rule_tokens)
    return mine_class_rules(tokenized, thresholds)


def classify_urls(
    pages: DataFrame, rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` columns.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise the
    highest-confidence mined rule whose tokens all occur in the URL applies, with ties broken by
    higher support and then in favour of blocking. Unmatched URLs are allowed, as are null URLs and
    those without ``://``, whose host and path are empty. Rows with duplicate URLs are all classified.
    """
    site_rule = _longest_site_rule(site_rules)

    def build_result(lookup_result: Column) -> Column:
        mined_rule = lookup_result["best"]
        return F.struct(
            site_rule["name"].alias("rule"),
            F.coalesce(site_rule["verdict"], mined_rule["verdict"], F.lit(ALLOW)).alias(
                "verdict"
            ),
            F.array_join(mined_rule["tokens"], " ").alias("mined_rule"),
            mined_rule["confidence"].alias("confidence"),
        )

    # Include page_id in the join key to avoid skew when many pages share a URL.
    key = F.struct("page_id", F.xxhash64("url").alias("url_hash"))
    urls = pages.select(key.alias("key"), url_tokens().alias("url_tokens"))
    parsed = with_struct_fields(
        pages, F.struct(url_host().alias("host"), url_path().alias("path"))
    )
    return with_lookup_results(
        parsed, key, materialize(_match_best_rules(urls, rules)), build_result
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find candidate rules via the inverted index and return the best full match for each key."""
    postings = urls.withColumn("index_token", F.explode_outer("url_tokens"))
    if is_broadcastable(rules):
        candidates = postings.join(F.broadcast(rules), "index_token")
    else:
        # Tokens such as host:com occur in most URLs, so salt them in proportion to their frequency.
        # The index_share values sum to at most one example's token count, bounding the broadcast.
        num_salts = F.ceil(
            F.col("index_share") * get_shuffle_partitions(urls.sparkSession)
        ).cast("int")
        hot_tokens = (
            rules.select("index_token", num_salts.alias("tasks"))
            .filter("tasks > 1")
            .distinct()
        )
        salt = F.pmod(F.hash("key"), F.coalesce("tasks", F.lit(1)))
        salted = postings.join(
            F.broadcast(hot_tokens), "index_token", "left"
        ).withColumn("salt", salt)
        replicated_rules = rules.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        candidates = salted.join(replicated_rules, ["index_token", "salt"])
    return (
        candidates.filter(F.size(F.array_except("tokens", "url_tokens")) == 0)
        .groupBy("key")
        .agg(
            F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("best")
        )
    )


def _longest_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_exprs = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for host, path, verdict in sorted(
            site_rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<name string, verdict string>")
    )


def get_labelled_urls(corpus: Corpus) -> DataFrame:
    """Return ``url, verdict`` for labelled documents, blocking toxic or low-quality ones."""
    should_block = (F.col("toxic") == 1) | (F.col("quality") == 0)
    verdict = F.when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict")
    labels = corpus.labels.select("doc_id", verdict).distinct()
    return (
        corpus.document_urls.distinct().join(labels, "doc_id").select("url", "verdict")
    )


def run_url_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    rule_tokens: int | None = None,
) -> DataFrame:
    """Allow or block each page's URL using the site rules and rules mined from the labels."""
    corpus = Corpus(spark, data_dir)
    rules = mine_rules(
        get_labelled_urls(corpus), min_support, min_confidence, rule_tokens=rule_tokens
    )
    return classify_urls(corpus.pages.select("page_id", "url"), rules, SITE_RULES).drop(
        "url"
    )
