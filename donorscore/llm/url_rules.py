"""URL filters: allow and block rules by host and path, and wildcard patterns behind them.

All rules run at once over every url, as bit-parallel automata. Each rule is a wildcard pattern for
the host and one for the path; its characters take one bit each in a row of 64-bit words. A step shifts the
bits of all patterns by one character and keeps those whose next character fits (Shift-And); a bit
in front of a ``*`` stays set. The steps run over a batch of urls side by side.

A rule such as ``example.org/es/`` holds for that host and its subdomains where the path starts
with ``/es/``. The longest rule that fits decides, of equally long ones the block rule. Where no rule
fits, a url is blocked if a wildcard pattern fits it and allowed otherwise. Null urls and urls without
``://`` have an empty host and path and are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table

DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Pages that hold no prose of their own: sign-in forms, carts, search results, feeds and files.
DEFAULT_PATTERNS = (
    "*/login*",
    "*/signin*",
    "*/cart/*",
    "*/checkout/*",
    "*/search/*",
    "*/wp-admin/*",
    "*/feed/",
    "*.rss",
    "*.zip",
    "*.exe",
    "ads.*",
    "*.doubleclick.*",
)
URLS_AT_ONCE = 4096

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class WildcardMatcher:
    """Which of many patterns match a text in full; ``*`` stands for any characters, even none."""

    def __init__(self, patterns: list[str]):
        # One bit per literal byte and one in front, set while nothing but stars has matched.
        literals = [[piece.encode() for piece in pattern.split("*")] for pattern in patterns]
        bits = sum(1 + sum(map(len, pieces)) for pieces in literals)
        self.words = max(1, -(-bits // 64))
        self.start, self.loops = self._mask(), self._mask()
        self.fits = np.zeros((256, self.words), dtype=np.uint64)
        self.ends = []
        at = 0
        for pieces in literals:
            self._set(self.start, at)
            for k, piece in enumerate(pieces):
                if k:
                    self._set(self.loops, at)
                for byte in piece:
                    at += 1
                    self._set(self.fits[byte], at)
            self.ends.append(at)
            at += 1

    def _mask(self) -> np.ndarray:
        return np.zeros(self.words, dtype=np.uint64)

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)

    def __call__(self, texts: list[str]) -> np.ndarray:
        """A row per text and a column per pattern: whether it matches."""
        encoded = [text.encode() for text in texts]
        lengths = np.array([len(text) for text in encoded], dtype=np.int64)
        # Longest first, so that the texts still running are always the first ones.
        order = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        joined = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        for i, n in enumerate(running):
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:n] = (moved & self.fits[joined[starts[:n] + i]]) | (now & self.loops)
        out = np.zeros((len(texts), len(self.ends)), dtype=bool)
        for k, end in enumerate(self.ends):
            out[order, k] = (state[:, end // 64] >> np.uint64(end % 64)) & one
        return out


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = DEFAULT_RULES,
    patterns: tuple[str, ...] = DEFAULT_PATTERNS,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row; ``rule`` is null where none fits.

    ``rules`` are pairs of verdict and ``host/path``; a ``*`` in them is a wildcard as well.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule[1]), rule[0] != "block"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A rule's host and path are matched apart, so that "*." runs over subdomains only and never into the path.
        parts = [rule.partition("/") for _, rule in ranked]
        match_hosts = WildcardMatcher([f"{sub}{host}" for host, _, _ in parts for sub in ("", "*.")])
        match_paths = WildcardMatcher([f"{slash}{path}*" for _, slash, path in parts])
        match_patterns = WildcardMatcher(list(patterns))
        for batch in batches:
            for k in range(0, len(batch), URLS_AT_ONCE):
                part = batch.iloc[k : k + URLS_AT_ONCE]
                split = [split_url(url) for url in part["url"]]
                hosts = match_hosts([host for host, _ in split]).reshape(len(split), len(ranked), 2).any(axis=2)
                fits = hosts & match_paths([path for _, path in split])
                first = np.where(fits.any(axis=1), fits.argmax(axis=1), -1)
                blocked = match_patterns([host + path for host, path in split]).any(axis=1)
                yield pd.DataFrame(
                    {
                        "page_id": part["page_id"],
                        "host": [host for host, _ in split],
                        "path": [path for _, path in split],
                        "rule": [ranked[i][1] if i >= 0 else None for i in first],
                        "verdict": [ranked[i][0] if i >= 0 else "block" if b else "allow" for i, b in zip(first, blocked, strict=True)],
                    }
                )

    id_type = pages.schema[id_column].dataType.simpleString()
    return pages.select(F.col(id_column).cast("string").alias("page_id"), F.col(url_column).alias("url")).mapInPandas(
        judge, "page_id string, host string, path string, rule string, verdict string"
    ).withColumn("page_id", F.col("page_id").cast(id_type))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict of the default rules and patterns on every page's url."""
    return judge_urls(read_table(spark, source_dir, "pages"))


PAGE_VERDICTS_SQL = """
WITH split AS (
    SELECT page_id,
           coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules(rule, verdict) AS (
    VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'), ('com/fr/', 'allow'), ('com/de/', 'block')
)
SELECT page_id, host, path, r.rule, r.verdict
FROM split LEFT JOIN rules r
  ON (host = split_part(rule, '/', 1) OR ends_with(host, '.' || split_part(rule, '/', 1)))
 AND starts_with(path, substr(rule, strpos(rule, '/')))
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST) = 1
"""
