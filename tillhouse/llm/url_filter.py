"""Allow or block web pages by URL rule, falling back to host reputation when no rule matches."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.link_graph import PropagationConfig, propagate_trust
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize

ALLOW, BLOCK = "allow", "block"

# A quarter of the seed distrust of a fully blocked host.
DEFAULT_MIN_DISTRUST = 0.25

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    min_distrust: float = DEFAULT_MIN_DISTRUST,
    link_subdomains: bool = True,
    propagation: PropagationConfig = PropagationConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule takes precedence, and block rules win ties. The rules also seed the
    link graph: a host's initial trust and distrust are the fractions of its pages that they allow
    and block. A page with no matching rule is blocked if, after propagation, its host's distrust
    is at least ``min_distrust`` and exceeds its trust.

    The rules compile to a single expression, which scales to a few thousand rules. Pass longer
    host lists directly to :func:`tillhouse.llm.link_graph.propagate_trust` as a seed table.

    Edges are the pages' hyperlinks to other hosts. With ``link_subdomains``, a host and its parent
    domain are also linked in both directions, so a new subdomain inherits its parent's reputation.

    A URL that is null or has no ``://`` gets an empty host and path and no scores, and is allowed.
    Null HTML has no links. Every row is returned, including those with null or duplicate ids.
    Empty input returns no rows, and extra columns are ignored.
    """
    url = sanitize_text(url_column)
    linked_hosts = F.regexp_extract_all(
        sanitize_text(html_column), F.lit(_LINK_HOST_PATTERN)
    )
    parsed = pages.select(
        F.col(id_column).alias("id"),
        _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        F.transform(F.array_distinct(linked_hosts), _lower_ascii).alias("linked"),
    )
    pages_with_rule = materialize(
        parsed.withColumn("rule", _longest_matching_rule(rules))
    )

    valid_pages = pages_with_rule.filter("host != ''")
    seeds = materialize(
        valid_pages.groupBy("host").agg(
            (F.count_if(F.col("rule.verdict") == ALLOW) / F.count("*")).alias("trust"),
            (F.count_if(F.col("rule.verdict") == BLOCK) / F.count("*")).alias(
                "distrust"
            ),
        )
    )
    edges = valid_pages.selectExpr("host AS source", "explode(linked) AS target")
    seeds = seeds.unionByName(_build_uncrawled_seeds(edges, seeds, rules))
    if link_subdomains:
        edges = edges.unionByName(_build_domain_edges(seeds.select("host")))
    host_scores = propagate_trust(edges, seeds, propagation)

    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    return broadcast_or_salted_join(
        pages_with_rule.drop("linked"), host_scores, "host", "id", "left"
    ).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(is_distrusted, BLOCK), F.lit(ALLOW)).alias(
            "verdict"
        ),
        "trust",
        "distrust",
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest match on ``host`` and ``path``, or null."""
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    match_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_uncrawled_seeds(
    edges: DataFrame, crawled_hosts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Build seeds for hosts seen only as link targets, using the rule matching their root path.

    Blocked hosts are often never crawled, but must still propagate distrust to hosts linking to them.
    """
    uncrawled_hosts = (
        edges.selectExpr("target AS host")
        .distinct()
        .join(crawled_hosts, "host", "left_anti")
    )
    verdict = _longest_matching_rule(rules)["verdict"]
    return uncrawled_hosts.withColumn("path", F.lit("/")).select(
        "host",
        (verdict == ALLOW).cast("double").alias("trust"),
        (verdict == BLOCK).cast("double").alias("distrust"),
    )


def _build_domain_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges along each host's parent chain, up to the second-level domain.

    Numeric IP addresses and names over the DNS length limit are skipped.
    """
    dns_hosts = hosts.filter(r"length(host) <= 253 AND host NOT RLIKE '^[0-9.:]+$'")
    subdomains = dns_hosts.selectExpr(
        "host", "size(split(host, '[.]')) AS labels"
    ).filter("labels > 2")
    parent_edges = subdomains.selectExpr(
        "host", "explode(sequence(3, labels)) AS kept"
    ).selectExpr(
        "substring_index(host, '.', -kept) AS child",
        "substring_index(host, '.', 1 - kept) AS parent",
    )
    return parent_edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (source, target)"
    )
