"""URL filtering with listed rules and mined association rules.

Listed rules judge whole hosts or parts of them. For all other URLs, frequent
pattern growth finds which combinations of URL tokens go with blocked or
allowed pages among labelled URLs. Rules with enough support and confidence
are kept, less those that a shorter rule covers at least as surely.

Mined rules are matched through an inverted index. Each is filed under the
least common token of its combination, so a URL meets only the rules filed
under its own tokens, and common tokens such as a top-level domain call up few.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
_VERDICT = "verdict="
_PARTS = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), capitals, capitals.lower())


def url_path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(rules: Mapping[str, str]) -> Column:
    """The longest listed rule that fits ``host`` and ``path``, or null.

    A rule such as ``example.org/es/`` fits its host and all subdomains, where
    the path starts with the rule's.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens(url: str) -> Column:
    """Distinct tokens of ``host``, ``path`` and the query's names; numbers are one token."""
    named = lambda kind, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), F.regexp_replace(x, r"^\d+$", "#")))
    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#?]+)"), F.lit(1))
    tokens = F.concat(named("host=", F.split("host", r"\.")), named("path=", F.split("path", r"[/._-]+")), named("query=", query))
    return F.array_sort(F.array_distinct(tokens))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(filed_under, tokens, verdict, confidence, support) from (tokens, verdict) rows."""
    spark = labelled.sparkSession
    schema = "filed_under string, tokens array<string>, verdict string, confidence double, support double"
    baskets = staged(labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items")), "baskets")
    if baskets.isEmpty():
        return spark.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(_VERDICT)))
    rules = rules.select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    rules = staged(rules, "rules")
    parts = rules.withColumn("left_out", F.explode("tokens")).where(F.size("tokens") > 1)
    parts = parts.select(F.col("tokens").alias("whole"), "verdict", F.array_remove("tokens", F.col("left_out")).alias("tokens"), F.col("confidence").alias("sure"))
    covered = parts.join(rules, ["tokens", "verdict"]).where("confidence >= sure").select(F.col("whole").alias("tokens"), "verdict").distinct()
    rules = rules.join(covered, ["tokens", "verdict"], "left_anti")
    common = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("tokens", "verdict", F.explode("tokens").alias("token")).join(common, "token")
    rarest = rarest.groupBy("tokens", "verdict").agg(F.min_by("token", F.struct("freq", "token")).alias("filed_under"))
    return staged(rules.join(rarest, ["tokens", "verdict"]).select("filed_under", "tokens", "verdict", "confidence", "support"), "index")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``.

    ``rules`` maps listed rules to ``allow`` or ``block``. The URLs they judge
    are the labels that association rules are mined from. Any other URL takes
    the verdict of the surest mined rule it fits, ties to larger support and
    then to ``block``, and is allowed where none fits. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Repeated rows
    and null ids stay. An empty table gives an empty result.
    """
    listed = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    split = pages.select("page_id", "url").withColumns({"host": url_host("url"), "path": url_path("url")})
    split = split.withColumn("rule", listed_rule(rules)).withColumn("tokens", url_tokens("url"))
    split = split.withColumn("listed", F.when(F.col("rule").isNotNull(), listed[F.col("rule")])).drop("url")
    mined = mine_rules(split.where("listed is not null").select("tokens", F.col("listed").alias("verdict")), min_support, min_confidence)

    combinations = split.where("listed is null").select(F.col("tokens").alias("held")).distinct()
    met = combinations.withColumn("filed_under", F.explode("held")).join(mined, "filed_under")
    met = met.where(F.size(F.array_except("tokens", "held")) == 0)
    surest = met.groupBy("held").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))
    judged = split.join(surest, (F.col("tokens") == F.col("held")) & F.col("listed").isNull(), "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict"))
