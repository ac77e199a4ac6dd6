"""Allow or block web pages by URL, using rule lists of any size.

A rule is a host and a path prefix, such as ``example.net/en/``. It matches URLs on that host or any subdomain whose
path starts with the prefix. A list has few distinct shapes, i.e. (host label count, path length) pairs, so each URL
is truncated to one lookup key per shape and the keys are looked up in the list's ``DigestArray``.
"""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from sheetledger.llm.digest_array import MAX_MAPPED_BYTES, SHARD_BYTES, DigestArray
from sheetledger.llm.tables import checkpoint
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.scratch import ScratchFolder, release

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, advertising, piracy and spam sites.
BLOCKLIST_KEYWORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


@dataclass(frozen=True)
class RuleList:
    array: DigestArray
    shapes: list[list[int]]

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        folder: Location | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> "RuleList":
        """Index a table of ``rule`` and ``verdict`` in a new shared ``folder``, by default in scratch space.

        Rules that are null or have no host are ignored. Any verdict other than ``allow`` blocks, as does a rule with
        conflicting verdicts.
        """
        spark = rules.sparkSession
        folder = SharedPath(spark, folder or ScratchFolder(spark, "rules"))
        host, path = (
            regexp_extract("rule", r"(?s)([^/]*)(.*)", group) for group in (1, 2)
        )
        entries = checkpoint(
            rules.filter(host != "")
            .groupBy(_ascii_lower(host).alias("host"), path.alias("path"))
            .agg(
                expr(f"IF(every(verdict <=> '{ALLOW}'), '{ALLOW}', '{BLOCK}') AS value")
            )
            .withColumn("text", concat("host", "path"))
        )
        shapes = (
            entries.select(size(split("host", r"\.")), length("path"))
            .distinct()
            .collect()
        )
        rule_list = cls(
            DigestArray.build(entries, folder, shard_bytes), sorted(map(list, shapes))
        )
        (folder / "shapes.json").create_json(rule_list.shapes)
        release(entries)
        return rule_list

    @classmethod
    def open(cls, spark: SparkSession, folder: Location) -> "RuleList":
        return cls(
            DigestArray.open(spark, folder),
            (SharedPath(spark, folder) / "shapes.json").read_json(),
        )

    def longest_fit(
        self,
        df: DataFrame,
        host: Column,
        path: Column,
        output_col: str,
        max_mapped_bytes: int,
    ) -> DataFrame:
        """Add ``output_col`` with the ``text`` and ``value`` of the longest matching rule. Block rules win ties."""
        shapes = from_json(lit(str(self.shapes)), "array<array<int>>")
        lookup_keys = transform(
            shapes,
            lambda shape: concat(
                call_function("substring_index", host, lit("."), -shape[0]),
                left(path, shape[1]),
            ),
        )
        matches = self.array.find(
            df, array_distinct(lookup_keys), output_col, max_mapped_bytes
        )
        ranked = f"transform({output_col}, fit -> (length(fit.text) AS length, fit.value AS value, fit.text AS text))"
        return matches.withColumn(output_col, expr(f"array_max({ranked})"))


def classify_urls(
    pages: DataFrame,
    rules: RuleList,
    blocklist: RuleList | None = None,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict``, replacing any columns with those names.

    The host is the part of ``url`` from the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. The verdict comes from ``rule``, the longest match in ``rules``. It falls back to
    ``listed``, the longest match in ``blocklist`` after stripping the host's userinfo, port and trailing dot.

    Unmatched pages are allowed, including those whose URL is null, empty or lacks ``://`` (these get an empty host and
    path). Rows are classified independently, so null ids and duplicates are preserved. Cost is linear in URL length.
    """
    passthrough = (
        struct("*").dropFields("host", "path", "rule", "listed", "verdict").alias("row")
    )
    df = pages.select(passthrough, *_parse_host_and_path())
    host = col("host")
    path = col("path")
    df = rules.longest_fit(df, host, path, "rule", max_mapped_bytes)
    if blocklist is None:
        df = df.withColumn("listed", lit(None).cast(df.schema["rule"].dataType))
    else:
        df = blocklist.longest_fit(
            df, _strip_userinfo_and_port(host), path, "listed", max_mapped_bytes
        )
    verdict = f"coalesce(rule.value, listed.value, '{ALLOW}') AS verdict"
    return df.selectExpr(
        "row.*", "host", "path", "rule.text AS rule", "listed.text AS listed", verdict
    )


def filter_allowed_urls(
    pages: DataFrame, rules: RuleList, blocklist: RuleList | None = None
) -> DataFrame:
    """Return the rows of ``pages`` that ``classify_urls`` allows, unchanged."""
    classified = classify_urls(
        pages.select("url", struct("*").alias("page")), rules, blocklist
    )
    return classified.filter(col("verdict") == ALLOW).select("page.*")


def build_domain_blocklist(
    pages: DataFrame, keywords: Iterable[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Build a block ``rule`` for each crawled domain with a keyword delimited by dots, dashes, underscores or digits.

    The rule starts at the last matching label, so it also covers the site's other hosts in this and future crawls.
    """
    label_pattern = (
        rf"(?:[^.]*[-_0-9])?(?:{'|'.join(map(re.escape, keywords))})(?:[-_0-9][^.]*)?"
    )
    hosts = pages.select(
        _strip_userinfo_and_port(_parse_host_and_path()[0]).alias("host")
    ).distinct()
    domains = hosts.select(
        regexp_extract(
            "host", rf"(?s)\A(?:.*\.)?({label_pattern}(?:\..*)?)\z", 1
        ).alias("rule")
    )
    return domains.filter("rule != ''").distinct().withColumn("verdict", lit(BLOCK))


def _parse_host_and_path() -> tuple[Column, Column]:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _strip_userinfo_and_port(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
