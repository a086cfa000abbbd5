"""Allow and block lists for web addresses.

Rules live in a trie over the host's labels from the last to the first, then over
the path's segments.  Checking an address walks the trie once, however many rules
there are; the deepest rule on the way decides.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most characters of rules that are sent to every task.
RULE_CHARACTERS = 200_000_000

#: Host, path and whether to allow, as the crawl uses them.
CRAWL_RULES = (
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
)


class Trie:
    """Rules by reversed host label, then by path segment.

    A node is ``[children, paths]``; a path node is ``[children, endings]``, where
    endings are the rules' last, perhaps unfinished, segments.
    """

    def __init__(self, rules: Iterable[tuple[str, str, bool]]):
        self.root: list = [{}, None]
        for host, path, allow in rules:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node[0].setdefault(label, [{}, None])
            node[1] = node[1] or [{}, {}]
            node = node[1]
            *whole, last = path.split("/")
            for segment in whole:
                node = node[0].setdefault(segment, [{}, {}])
            node[1][last] = (host + path, allow)

    def find(self, host: str, path: str) -> tuple[str, bool] | None:
        """The rule of the longest host, and of its rules that of the longest path."""
        node, paths = self.root, []
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            if node[1]:
                paths.append(node[1])
        segments = path.split("/")
        for node in reversed(paths):
            best = None
            for segment in segments:
                # Few rules end in one place; a rule's last segment may be the start of the path's.
                best = max(((len(e), r) for e, r in node[1].items() if segment.startswith(e)), default=(0, best))[1]
                node = node[0].get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, bool]] = CRAWL_RULES, otherwise: bool = True) -> DataFrame:
    """Judge every address: ``page_id, host, path, rule, verdict``.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.  Addresses that no rule fits are allowed unless ``otherwise`` is
    false.  Null and addresses without ``://`` have an empty host and path.
    Repeated rows get a row each.
    """
    rules = list(rules)
    if sum(len(h) + len(p) for h, p, _ in rules) > RULE_CHARACTERS:
        raise ValueError("too many rules to send to every task; judge the pages by one part of the rules after another")
    shared = pages.sparkSession.sparkContext.broadcast(Trie(rules))

    @F.pandas_udf("rule string, allow boolean")
    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [shared.value.find(h, p) or (None, otherwise) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "allow"])

    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parted = pages.select(F.col("page_id").cast("long").alias("page_id"), rest.alias("rest")).select(
        "page_id",
        F.translate(F.substring_index("rest", "/", 1), upper, lower).alias("host"),
        F.regexp_extract("rest", r"(?s)^[^/]*(.*)$", 1).alias("path"),
    )
    found = parted.withColumn("found", find("host", "path"))
    return found.select("page_id", "host", "path", "found.rule", F.when(F.col("found.allow"), "allow").otherwise("block").alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page by the crawl's rules."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"))
