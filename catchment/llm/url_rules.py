"""URL filter: stated rules first, then rules mined from the URLs that those decide.

Frequent combinations of URL tokens (parts of the host, folders of the path) that nearly always come with the same
verdict become association rules. They are looked up by their rarest token, so a URL meets only rules it may fit.
Everything is built from DataFrame functions and Spark's own FP-growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

Rule = tuple[str, str, str]  # verdict ("allow" or "block"), host, path


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (lower case, between the first ``://`` and ``/``, ``?`` or ``#``) and ``path`` (up to ``?`` or
    ``#``). Both are empty for a null URL and one without ``://``."""
    at = F.locate("://", F.col(url_col))
    rest = F.when(at > 0, F.substring(F.col(url_col), at + 3, F.length(url_col))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _stated(rules: Sequence[Rule]) -> Column:
    """The longest stated rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _tokens() -> Column:
    """Parts of the host and folders of the path. Folders that are all digits name single pages, so they are left out."""
    folders = F.filter(F.split("path", "/"), lambda x: (x != "") & ~x.rlike("^[0-9]+([.].*)?$"))
    return F.array_sort(F.array_distinct(F.concat(F.transform(F.split("host", "[.]"), lambda x: F.concat(F.lit("host:"), x)),
                                                  F.transform(folders, lambda x: F.concat(F.lit("path:"), x)))))


def mine_rules(judged: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``tokens``, ``verdict``, ``confidence``, ``support`` from rows of ``tokens`` and ``verdict``.

    A rule needs the given share of all rows and of the rows with its tokens. One that has all tokens of another
    with the same verdict and no more confidence is dropped.
    """
    baskets = judged.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("verdict:")))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 5).alias("verdict"),
                     "confidence", "support"))
    # Rules are few (their number depends on the support, not on the rows), so each looks for shorter ones by token.
    shorter = rules.select(F.explode("tokens").alias("t"), F.col("tokens").alias("s"), F.col("verdict").alias("v"),
                           F.col("confidence").alias("c"))
    worse = (rules.withColumn("t", F.explode("tokens")).join(shorter, "t")
             .where((F.col("v") == F.col("verdict")) & (F.col("c") >= F.col("confidence"))
                    & (F.size("s") < F.size("tokens")) & (F.size(F.array_except("s", "tokens")) == 0))
             .select("tokens", "verdict").distinct())
    return rules.join(worse, ["tokens", "verdict"], "left_anti")


def judge_urls(urls: DataFrame, rules: Sequence[Rule], url_col: str = "url", min_support: float = 0.005,
               min_confidence: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    The longest stated rule that fits the host or a parent domain and the start of the path decides. Without one,
    ``rule`` is null and the most confident mined rule decides (the larger, then "block", among equals); a URL that
    fits none is allowed.
    """
    split = (with_host_and_path(urls, url_col).withColumn("_stated", _stated(rules)).withColumn("_tokens", _tokens()))
    judged = split.where("_stated is not null").select(F.col("_tokens").alias("tokens"), "_stated.verdict")
    mined = mine_rules(judged, min_support, min_confidence)
    open_sets = split.where("_stated is null").select("_tokens").distinct()
    seen = open_sets.select(F.explode("_tokens").alias("token")).groupBy("token").count()
    rarest = W.Window.partitionBy("tokens", "verdict").orderBy("count", "token")
    index = (mined.withColumn("token", F.explode("tokens")).join(seen, "token")
             .withColumn("_n", F.row_number().over(rarest)).where("_n = 1").drop("_n", "count"))
    found = (open_sets.withColumn("token", F.explode("_tokens")).join(index, "token")
             .where(F.size(F.array_except("tokens", "_tokens")) == 0)
             .groupBy("_tokens").agg(F.max(F.struct("confidence", "support", "verdict")).alias("_mined")))
    return (split.join(found, "_tokens", "left")
            .withColumns({"rule": F.col("_stated.rule"),
                          "verdict": F.coalesce("_stated.verdict", "_mined.verdict", F.lit("allow"))})
            .drop("_tokens", "_stated", "_mined"))
