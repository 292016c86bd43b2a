"""URL filtering with explicit rules, falling back to trust and distrust scores propagated over the host link graph.

Trust is personalised PageRank from trusted seeds (TrustRank; Gyongyi, Garcia-Molina and Pedersen, 2004). Distrust is the
same from blocked seeds on the reversed graph (Anti-TrustRank; Krishnan and Raj, 2006), so it reaches hosts linking to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    every,
    explode,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    stack,
    transform,
    translate,
    when,
    xxhash64,
)

from clicktide.functions.columns import evaluate_once
from clicktide.functions.literals import array_literal, as_struct_type
from clicktide.operators.joins import lookup_join
from clicktide.session import ScratchSpace, cached, materialize, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
# A host becomes a blocked seed if one of these appears as a dot- or hyphen-delimited token in its name.
BLOCKED_WORDS = (
    "adult",
    "ads",
    "bet",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LANE_KEY = ["trusted", "host", "lane"]
_RULE = "verdict string, host string, path string"
_ANCHOR = r"""(?i)<a\s[^<>]*+>"""
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s>]+)"""
_DISOWNED = r"""(?i)\srel\s*+=\s*+["']?[^"'=]*?\b(?:nofollow|sponsored|ugc)\b"""


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings. The random walk follows a link with probability ``damping`` and otherwise restarts at a seed.

    Scores are normalised to a total mass of 1 per seed. Propagation stops when the residual is at most ``tolerance`` per
    seed. A host is blocked if its distrust is at least ``min_distrust`` and exceeds ``trust_ratio`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.02
    trust_ratio: float = 1.0
    edges_per_task: int = 100_000

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("damping must be in [0, 1) and tolerance must be positive")


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return coalesce(_ascii_lower(regexp_extract(url, r"://([^/?#]*)", 1)), lit(""))


def extract_path(url: Column | str) -> Column:
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def apply_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``ruling``. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_array = array_literal(
        [rule._asdict() for rule in sorted_rules], as_struct_type(_RULE)
    )

    def matches_rule(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return in_domain & col("path").startswith(rule["path"])

    parsed = pages.select(
        col(id_column).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    rule_matches = evaluate_once(
        parsed, fitting=get(F.filter(rule_array, matches_rule), 0)
    )
    rule = concat("fitting.host", "fitting.path").alias("rule")
    return rule_matches.select(
        "page_id", "host", "path", rule, col("fitting.verdict").alias("ruling")
    )


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Count linking pages per host pair as ``(source, target, weight)``, excluding nofollow, sponsored and ugc links."""
    anchors = regexp_extract_all(html, lit(_ANCHOR), 0)
    followable = F.filter(
        anchors, lambda tag: tag.contains("//") & ~tag.rlike(_DISOWNED)
    )
    targets = array_distinct(
        transform(
            followable, lambda tag: _ascii_lower(regexp_extract(tag, _LINKED_HOST, 1))
        )
    )
    links = pages.select(
        extract_host(url).alias("source"), explode(targets).alias("target")
    )
    external_links = links.where("source != '' AND target NOT IN ('', source)")
    return external_links.groupBy("source", "target").agg(count("*").alias("weight"))


def seed_hosts(
    rule_matches: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Derive ``(host, trusted)`` seeds from the output of ``apply_rules``.

    A host is a blocked seed if its name contains a blocked word or rules block all its pages. Otherwise, it is a trusted
    seed if rules allow all its pages.
    """
    word_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    all_allowed, all_blocked = (
        every(col("ruling").eqNullSafe(verdict)) for verdict in (ALLOW, BLOCK)
    )
    hosts = (
        rule_matches.where(col("host") != "")
        .groupBy("host")
        .agg(all_allowed.alias("allowed"), all_blocked.alias("barred"))
    )
    is_blocked = col("barred") | col("host").rlike(
        rf"(?:^|[.-])(?:{word_pattern})(?:$|[.:-])"
    )
    return hosts.where(is_blocked | col("allowed")).select(
        "host", (~is_blocked).alias("trusted")
    )


def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``blocked`` for every host that either score propagates to.

    ``links`` are ``(source, target, weight)`` and ``seeds`` are ``(host, trusted)``. A blocked seed is always blocked,
    even if it is also trusted; other trusted seeds never are. Rows with nulls are dropped and the weights of duplicate
    links are summed.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        seeds = scratch.table(seeds.select("host", "trusted").dropna().distinct())
        links = scratch.table(
            links.select("source", "target", "weight").dropna().where("weight > 0")
        )
        edges = _build_edges(links, propagation, scratch)
        salt_buckets = scratch.table(edges.select(_LANE_KEY).distinct())
        num_partitions = min(
            edges.count() // propagation.edges_per_task + 1,
            get_shuffle_partitions(links.sparkSession),
        )

        # Trust and distrust propagate together, keyed by ``trusted``. ``fresh`` is the residual score not yet propagated.
        scores = seeds.withColumns({"score": lit(1.0), "fresh": lit(1.0)})
        residuals = initial_mass = _sum_residual_scores(scores)
        with _bucketed_table(edges, _LANE_KEY, num_partitions) as edges:
            while any(
                residuals[trusted] > propagation.tolerance * initial_mass[trusted]
                for trusted in initial_mass
            ):
                scores = scratch.table(
                    _pass_on(scores, salt_buckets, edges, propagation.damping),
                    replacing=scores,
                )
                residuals = _sum_residual_scores(scores)
        return materialize(_classify_hosts(scores, seeds, propagation))


@contextmanager
def _bucketed_table(
    table: DataFrame, keys: list[str], tasks: int
) -> Iterator[DataFrame]:
    """Cache a stored table, partitioned and sorted for repeated joins on ``keys``. Lost partitions are reread from storage."""
    with cached(
        table.repartition(tasks, *keys).sortWithinPartitions(keys)
    ) as cached_table:
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached_table.count()
        yield cached_table


def _sum_residual_scores(scores: DataFrame) -> dict[bool, float]:
    return dict(scores.groupBy("trusted").sum("fresh").collect())


def _pass_on(
    scores: DataFrame, lanes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Run one power iteration step. Contributions to a popular host are aggregated map-side before the shuffle."""
    active_edges = (
        scores.where("fresh > 0")
        .join(lanes, ["trusted", "host"])
        .join(edges, _LANE_KEY)
    )
    contribution = col("fresh") * col("share") * damping
    incoming = active_edges.select(
        "trusted",
        col("to").alias("host"),
        contribution.alias("score"),
        contribution.alias("fresh"),
    )
    hosts = (
        scores.withColumn("fresh", lit(0.0))
        .unionByName(incoming)
        .groupBy("trusted", "host")
    )
    return hosts.agg(F.sum("score").alias("score"), F.sum("fresh").alias("fresh"))


def _build_edges(
    links: DataFrame, propagation: PropagationConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build forward edges for trust and reverse edges for distrust. ``share`` is the weight normalised per ``host``.

    Edges of high-degree hosts are salted (the ``lane`` column) to avoid skew.
    """
    both_directions = stack(
        lit(2), lit(True), "source", "target", lit(False), "target", "source"
    )
    directed = links.select("weight", both_directions.alias("trusted", "host", "to"))
    num_salt_buckets = ceil(count("*") / propagation.edges_per_task).alias("lanes")
    outgoing_totals = scratch.table(
        directed.groupBy("trusted", "host").agg(
            F.sum("weight").alias("total"), num_salt_buckets
        )
    )
    return scratch.table(
        lookup_join(directed, outgoing_totals, ["trusted", "host"]).select(
            "trusted",
            "host",
            pmod(xxhash64("to"), col("lanes")).alias("lane"),
            "to",
            (col("weight") / col("total")).alias("share"),
        )
    )


def _classify_hosts(
    scores: DataFrame, seeds: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    # A walk restarts at a seed when it hits a dangling node, which is equivalent to rescaling all scores uniformly.
    with_seed_flag = scores.join(
        seeds.withColumn("seed", lit(True)), ["trusted", "host"], "left"
    )
    scale = dict(
        with_seed_flag.groupBy("trusted").agg(count("seed") / F.sum("score")).collect()
    )
    trusted = col("trusted")
    hosts = with_seed_flag.groupBy("host").agg(
        (
            F.sum(when(trusted, col("score")).otherwise(0.0)) * scale.get(True, 0.0)
        ).alias("trust"),
        (
            F.sum(when(~trusted, col("score")).otherwise(0.0)) * scale.get(False, 0.0)
        ).alias("distrust"),
        F.max(when(col("seed"), ~trusted)).alias("blocked_seed"),
    )
    distrust = col("distrust")
    is_distrusted = (distrust >= propagation.min_distrust) & (
        distrust > col("trust") * propagation.trust_ratio
    )
    return hosts.select(
        "host",
        "trust",
        "distrust",
        coalesce("blocked_seed", is_distrusted).alias("blocked"),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and its host's ``trust`` and ``distrust``.

    The verdict comes from the matching rule, falling back to host reputation computed from the links in ``pages``.
    ``seeds`` are ``(host, trusted)`` and default to the output of ``seed_hosts``.

    A URL that is null or lacks ``://`` has an empty host and path. A host that neither score reaches gets 0 for both and
    is allowed. Null HTML has no links. Every row is classified regardless of its id, other columns are ignored, and empty
    input returns no rows.
    """
    rule_matches = apply_rules(pages, rules, id_column, url)
    seeds = seed_hosts(rule_matches) if seeds is None else seeds
    reputation = host_reputation(host_links(pages, url, html), seeds, propagation)
    verdict = coalesce("ruling", when(col("blocked"), BLOCK), lit(ALLOW))
    scored = lookup_join(rule_matches, reputation, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )
