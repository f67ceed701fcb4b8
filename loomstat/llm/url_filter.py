"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is turned round (``www.example.com`` becomes ``com.example.www.``), so a rule for a host
and all its subdomains covers one interval of keys. URLs and rules are dealt to key ranges, each
range is sorted, and one sweep keeps a stack of the hosts whose intervals are open. A host with
very many URLs spreads over several ranges.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import type_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sorts behind every key that starts with the same host.
LAST = "\U0010ffff"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_part(url: Column, group: int) -> Column:
    """Group 1: the host, ``A-Z`` lowered; group 2: the path. Both empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenRules:
    """The rules of the hosts around the current key, innermost last."""

    def __init__(self) -> None:
        self.hosts: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def close(self, key: str) -> None:
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.close(key)
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, {}))
        paths = self.hosts[-1][1]
        # of two equal rules with other verdicts, block holds
        paths[path] = max(paths.get(path, (rule, verdict)), (rule, verdict))

    def longest(self, key: str, path: str) -> tuple[str, str] | None:
        self.close(key)
        fitting = [
            found
            for _, paths in self.hosts
            for size in sorted({len(start) for start in paths}, reverse=True)
            if size <= len(path) and (found := paths.get(path[:size]))
        ]
        return max(fitting, key=lambda found: (len(found[0]), found), default=None)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
    ranges: int | None = None,
) -> DataFrame:
    """(id, host, path, rule, verdict) of every URL: the longest rule that fits decides.

    ``rules`` has verdict, host and path; hosts are in lower case. A URL that no rule fits gets
    a null rule and the ``default`` verdict, also when it is null, empty or without ``://``.
    Repeated pages and null ids stay as they are; other columns are left out.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame([tuple(rule) for rule in rules], "verdict string, host string, path string")
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = type_of(pages, id_column)
    host, url = F.translate(url_part(F.col("url"), 1), UPPER, LOWER), F.col(url_column)
    urls = pages.select(F.col(id_column).alias("id"), url.alias("url"))
    urls = urls.select("id", host.alias("host"), url_part(F.col("url"), 2).alias("path")).withColumn("key", host_key(F.col("host")))

    # Only the balance of the ranges depends on these keys: a fixed number for each range.
    picked = urls.orderBy(F.xxhash64("id", "key")).select("key").limit(20 * ranges).collect()
    edges = sorted(row.key for row in picked)[20::20]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, spread: pd.Series) -> pd.Series:
        found = []
        for key, salt in zip(keys, spread):
            first = bisect_left(edges, key)
            found.append(first + salt % (bisect_right(edges, key) - first + 1))
        return pd.Series(found, dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(edges, key), bisect_right(edges, key + LAST) + 1)) for key in keys])

    sent = urls.withColumn("range", range_of("key", F.abs(F.xxhash64("id", "path") % 1_000_003)))
    text = F.concat("host", "path")
    opened = rules.where("host is not null and path is not null").select(
        F.lit(None).cast(id_type).alias("id"), "host", "path", host_key(F.col("host")).alias("key"), text.alias("rule"), "verdict"
    )
    opened = opened.withColumn("range", F.explode(ranges_of("key")))
    both = sent.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).unionByName(opened)
    ordered = both.repartition(ranges, "range").sortWithinPartitions("range", "key", F.col("verdict").isNull())

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules, now = OpenRules(), None
        for batch in batches:
            kept, found = [], []
            columns = [batch.column(name).to_pylist() for name in ("range", "key", "path", "rule", "verdict")]
            for row, (number, key, path, rule, verdict) in enumerate(zip(*columns)):
                if number != now:
                    open_rules, now = OpenRules(), number
                if verdict is not None:
                    open_rules.add(key, path, rule, verdict)
                else:
                    kept.append(row)
                    found.append(open_rules.longest(key, path) or (None, default))
            rows = batch.take(pa.array(kept, pa.int64()))
            names, verdicts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("host"), rows.column("path"), pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "host", "path", "rule", "verdict"],
            )

    judged = ordered.mapInArrow(sweep, f"id {id_type}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)
