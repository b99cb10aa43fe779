"""Allow and block lists for URLs, matched by a tree over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A host with all its subdomains, and the start of the paths it holds for (``/`` for all)."""

    verdict: str
    host: str
    path: str = "/"


class RuleTree:
    """Finds the longest rule for a URL; more host labels win over a longer path.

    Host labels lead down the tree from the last to the first.  At each host node
    hangs a tree of path segments.  A rule's path may end within a segment, so the
    rest after its last slash is compared as text.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            *segments, rest = rule.path.split("/")
            paths = node.setdefault(None, {})
            for segment in segments:
                paths = paths.setdefault(segment, {})
            paths.setdefault(None, []).append((rest, rule))
            paths[None].sort(key=lambda entry: (-len(entry[0]), entry[1].verdict != "block"))

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, or None; a tie goes to block."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            best = self._in_paths(node.get(None), path) or best
        return best

    @staticmethod
    def _in_paths(paths: dict | None, path: str) -> Rule | None:
        best = None
        segments = path.split("/")
        for i, segment in enumerate(segments):
            if paths is None:
                break
            here = "/".join(segments[i:]) if None in paths else ""
            best = next((rule for rest, rule in paths.get(None, ()) if here.startswith(rest)), best)
            # Only a segment that a slash follows is complete.
            paths = paths.get(segment) if i + 1 < len(segments) else None
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    The host is what follows the first ``://`` up to a slash, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path goes on from there up to ``?``, ``#`` or
    the end.  Both are empty for a null url or one without ``://``.  ``rule`` is
    the host and path of the rule that decides, null where none fits and the
    verdict is ``default``.  Rows, repeated ones too, are judged one by one; other
    columns are ignored.  The rules are sent to every executor: they are a list
    the caller holds in memory, whatever the number of pages.
    """
    tree = pages.sparkSession.sparkContext.broadcast(RuleTree(rules))

    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [tree.value.find(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r and r.host + r.path for r in found], "verdict": [r.verdict if r else default for r in found]})

    decision = F.pandas_udf(decide, "rule string, verdict string")
    after = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    split = pages.select("page_id", after.alias("after")).select(
        "page_id",
        F.translate(F.regexp_extract("after", "^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("after", "(?s)/.*$", 0).alias("path"),
    )
    return split.withColumn("found", decision("host", "path")).select("page_id", "host", "path", "found.rule", "found.verdict")
