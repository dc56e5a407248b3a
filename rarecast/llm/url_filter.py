"""Allow or block URLs using rules and link-based host reputation.

Trust propagates from trusted hosts along outgoing links, as personalised PageRank. Distrust
propagates from blocked hosts back to the hosts linking to them (Gyöngyi, Garcia-Molina and Pedersen,
"Combating web spam with TrustRank"; Krishnan and Raj, "Web spam detection with anti-trust rank").
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.columns import ascii_lower, text_or_empty
from rarecast.llm.joins import Lookup
from rarecast.operators.combining import with_shuffle_hint, union_by_name
from rarecast.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"
LINKS_PER_PART = 2**18

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` to ``/``, ``?`` or ``#``); empty if none."""
    return ascii_lower(
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url_col: str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 2)


def with_matching_rule(
    pages: DataFrame, rules: Mapping[str, str], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` (null if no match).

    A rule such as ``example.org/news/`` matches that host and its subdomains by path prefix.
    Among rules of equal length, a block rule takes precedence.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(f"a rule maps 'host/path' to '{ALLOW}' or '{BLOCK}'")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, _, path = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{domain.lower()}")
        rule_struct = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        match_exprs.append(
            F.when(in_domain & F.col("path").startswith(f"/{path}"), rule_struct)
        )
    longest_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_df = pages.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )
    return parsed_df.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the distinct links from a ``source`` host to a different ``target`` host."""
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty(html_col), F.lit(_LINK_HOST_PATTERN), 1)
    )
    return (
        pages.select(
            extract_host(url_col).alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", ascii_lower(F.col("target")))
        .filter("source != '' AND source != target")
        .distinct()
    )


def derive_seed_hosts(
    pages: DataFrame,
    rules: Mapping[str, str],
    blocked_words: Sequence[str] = (),
    url_col: str = "url",
) -> DataFrame:
    """Derive (``host``, ``verdict``) seeds, for use when no curated host list is available.

    A host is a seed if the rules give a majority of its pages the same verdict. It is always a
    blocked seed if its name, split on dots and hyphens, contains one of ``blocked_words``.
    """
    blocklist = F.array(*map(F.lit, blocked_words)).cast("array<string>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[.-]"), blocklist)

    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    verdict = F.when(has_blocked_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    by_host = (
        with_matching_rule(pages, rules, url_col).filter("host != ''").groupBy("host")
    )
    return by_host.agg(verdict.alias("verdict")).dropna()


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, n_steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` within ``n_steps`` hops of a seed.

    Each seed starts with a score of 1. In each iteration, a host multiplies the score it just
    received by ``damping`` and splits it evenly among its neighbours. The totals are personalised
    PageRank scores in units of one seed, so thresholds do not depend on the size of the graph.

    Links and seeds are deduplicated; rows with nulls and self-loops are ignored.
    """
    if not 0 < damping < 1 or n_steps < 0:
        raise ValueError(
            "the damping must lie in (0, 1), and the steps must not be negative"
        )
    degrees_df, edges_df = _build_adjacency_lists(links)
    frontier = Lookup.of(
        seeds.select("host", "verdict")
        .dropna()
        .distinct()
        .withColumn("amount", F.lit(1.0))
    )
    step_dfs = [frontier.table]
    while len(step_dfs) <= n_steps and not frontier.is_empty:
        contributions_df = degrees_df.join(
            frontier.join_side, ["host", "verdict"]
        ).selectExpr(
            *("host", "verdict", "explode(sequence(0, n_parts - 1)) AS part"),
            f"amount * {damping}D / degree AS amount",
        )
        frontier = Lookup.of(
            edges_df.join(
                with_shuffle_hint(contributions_df), ["host", "verdict", "part"]
            )
            .groupBy(F.col("neighbour").alias("host"), "verdict")
            .agg(F.sum("amount").alias("amount"))
        )
        step_dfs.append(frontier.table)
    totals = (
        F.sum(
            F.when(F.col("verdict") == verdict, F.col("amount")).otherwise(0.0)
        ).alias(name)
        for verdict, name in ((ALLOW, "trust"), (BLOCK, "distrust"))
    )
    return union_by_name(step_dfs).groupBy("host").agg(*totals)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    reputation: DataFrame,
    url_col: str = "url",
    max_distrust: float = 0.1,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and the ``verdict``.

    The longest matching rule takes precedence. If none matches, a host is blocked when its distrust
    exceeds both ``max_distrust`` and its trust. Ties, hosts unreachable from any seed, and null or
    malformed URLs (whose host and path are empty) are allowed. All rows are returned, including
    duplicates.
    """
    with_rules_df = with_matching_rule(pages, rules, url_col).drop("trust", "distrust")
    reputation_lookup = Lookup.of(reputation.select("host", "trust", "distrust"))
    scored_df = reputation_lookup.join(with_rules_df).withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust")}
    )
    is_distrusted = F.col("distrust") > F.greatest("trust", F.lit(max_distrust))
    reputation_verdict = F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", F.coalesce("verdict", reputation_verdict))


def _build_adjacency_lists(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each host's degree and its edges, salted into buckets of bounded size."""
    directions_expr = f"stack(2, source, '{ALLOW}', target, target, '{BLOCK}', source)"
    edges_df = checkpoint(
        links.filter("source != target")
        .select("source", "target")
        .distinct()
        .selectExpr(f"{directions_expr} AS (host, verdict, neighbour)")
    )
    join_key_expr = "concat(verdict, host) AS outlet"
    degrees_df = checkpoint(
        edges_df.groupBy("host", "verdict")
        .agg(F.count("*").alias("degree"))
        .selectExpr("*", f"ceil(degree / {LINKS_PER_PART}) AS n_parts")
    )
    hub_lookup = Lookup.of(
        degrees_df.filter("n_parts > 1").selectExpr(join_key_expr, "n_parts")
    )
    salted_edges_df = hub_lookup.join(
        edges_df.selectExpr("*", join_key_expr)
    ).selectExpr(
        "host",
        "verdict",
        "pmod(xxhash64(neighbour), nvl(n_parts, 1)) AS part",
        "neighbour",
    )
    return degrees_df, checkpoint(salted_edges_df)
