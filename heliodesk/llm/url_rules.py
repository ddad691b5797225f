"""Allowing and blocking pages by URL rules that are looked up by their rarest token.

Each rule is stored under the one of its literal tokens that occurs in the fewest URLs. The tokens
of a URL fetch the rules stored under them, and only those run their regular expressions, so the
cost of a URL hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.llm.storage import read

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """Patterns for a whole host and a whole path; ``tokens`` stand in every URL that fits."""

    name: str
    verdict: str
    host: str
    path: str
    tokens: tuple[str, ...]
    site: bool  # a site's rule is named in the result and overrides general patterns


def site_rule(verdict: str, site: str) -> Rule:
    """A rule like ``example.net/en/``: a host with its subdomains, and the start of a path."""
    host, _, path = site.partition("/")
    sure = re.sub(r"[a-z0-9]+\Z", "", f"/{path}".lower())  # a last token may go on in the URL
    return Rule(site, verdict, rf"(?:.*\.)?{re.escape(host)}", rf"/{re.escape(path)}.*", tuple(_TOKEN.findall(f"{host}{sure}")), True)


def pattern_rule(verdict: str, name: str, host: str = ".*", path: str = ".*") -> Rule:
    """A general pattern, named by literal tokens that every fitting URL contains."""
    return Rule(name, verdict, host, path, tuple(_TOKEN.findall(name)), False)


SITES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
]
PATTERNS = [
    pattern_rule("block", "cheap-pills", host=r"(?:.*\.)?cheap-pills\..*"),
    pattern_rule("block", "spam-farm", host=r"(?:.*\.)?spam-farm\..*"),
    pattern_rule("block", "casino", host=r"(?:.*[.-])?casino[.-].*"),
    pattern_rule("block", "wp-login", path=r".*/wp-login\.php"),
]


class RuleIndex:
    """Rules by their rarest token."""

    def __init__(self, rules: list[Rule], frequency: dict[str, int]):
        self._rules: dict[str, list] = defaultdict(list)
        for rule in rules:
            # Without a literal token, a rule is tried on every URL.
            rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default="")
            compiled = re.compile(rule.host, re.DOTALL), re.compile(rule.path, re.DOTALL)
            self._rules[rarest].append((len(rule.name) * rule.site, rule, *compiled))

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The longest fitting site rule's name and the verdict; else a pattern's, else allow."""
        tokens = {"", *_TOKEN.findall(host), *_TOKEN.findall(path.lower())}
        candidates = [c for token in tokens if token in self._rules for c in self._rules[token]]
        fitting = [(n, r.name, r) for n, r, h, p in candidates if h.fullmatch(host) and p.fullmatch(path)]
        if not fitting:
            return None, "allow"
        rule = max(fitting)[2]
        return (rule.name if rule.site else None), rule.verdict


def parse(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    Token frequencies are counted over all URLs, for the tokens of the rules only. Repeated rows
    and NULL keys give one row each; other columns are ignored.
    """
    host, path = parse(F.col(url))
    parsed = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    wanted = sorted({t for rule in rules for t in rule.tokens})
    tokens = F.explode(F.array_distinct(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+"))).alias("token")
    counts = parsed.select(tokens).where(F.col("token").isin(wanted)).groupBy("token").count()
    frequency = {r["token"]: r["count"] for r in counts.collect()}  # at most one per rule token

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(rules, frequency)
        for batch in batches:
            verdicts = [index.judge(h, p) for h, p in zip(batch["host"], batch["path"])]
            batch["rule"] = pd.Series([v[0] for v in verdicts], batch.index, object)
            batch["verdict"] = pd.Series([v[1] for v in verdicts], batch.index, object)
            yield batch

    kind = parsed.schema["key"].dataType.simpleString()
    return parsed.mapInPandas(judge, f"key {kind}, host string, path string, rule string, verdict string").withColumnRenamed("key", key)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(read(spark, tables_dir, "pages"), SITES + PATTERNS)
