"""URL filter with mined association rules and a list of explicit ones.

URLs are sets of tokens: parts of the host name, path segments with numbers
generalised, query keys and the scheme.  From URLs labelled good or bad, FP-growth
mines the token combinations that imply ``bad`` with enough support and confidence.
A rule is filed under its rarest token; a URL looks up its tokens in that index and
is blocked if all tokens of a rule found there are in it.

Explicit rules such as ``example.net/en/`` go first: one fits its host and all
subdomains if the path starts with the rule's, and the longest that fits decides.

A NULL URL, or one without ``://``, has an empty host and path and is allowed.  Too
few labels, or labels that URLs do not explain, give no mined rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.columns import ascii_lower
from carlot.llm.storage import stored
from carlot.sources.tables import read_table

EXPLICIT = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BAD = "label:bad"


def host_of(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def explicit_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest explicit rule that fits, or NULL."""
    out = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = (F if out is None else out).when(fits, F.lit(rule))
    return F.lit(None).cast("string") if out is None else out


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; digits in path segments read as one 0."""
    def tagged(parts: Column, kind: str) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))
    segments = F.split(F.regexp_replace(path_of(url), "[0-9]+", "0"), "/")
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), F.lit(1))
    return F.array_distinct(F.concat(tagged(F.split(host_of(url), "[.-]"), "host:"), tagged(segments, "path:"),
                                     tagged(keys, "query:")))


def mine_rules(labelled: DataFrame, *, support: float = 0.002, confidence: float = 0.5,
               certainty: float = 1.96) -> DataFrame:
    """``(token, tokens)``: token sets that imply bad URLs, filed under the rarest token of each.

    ``labelled`` has ``tokens`` and the boolean ``bad``.  A rule counts if even the
    lower bound of its confidence, ``certainty`` standard errors down, reaches
    ``confidence``; this keeps chance finds out.
    """
    sets = stored(labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD)))
                                       .otherwise(F.col("tokens")).alias("items")))
    total = sets.count()
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(sets)
    z, share, rows = certainty ** 2, F.col("confidence"), F.col("support") * total / F.col("confidence")
    lower = (share + z / (2 * rows) - certainty * F.sqrt((share * (1 - share) + z / (4 * rows)) / rows)) / (1 + z / rows)
    rules = (model.associationRules.where((F.col("consequent") == F.array(F.lit(BAD))) & (lower >= confidence))
             .select(F.array_sort("antecedent").alias("tokens")))
    rarity = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return stored(rules.select("tokens", F.explode("tokens").alias("token")).join(rarity, "token")
                       .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))


def judge(urls: DataFrame, index: DataFrame, id: str, url: str, explicit: dict[str, str] = EXPLICIT) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row; ids must tell the rows apart."""
    rows = urls.select(F.col(id).alias("id"), F.col(url).alias("url"))
    looked_up = rows.select("id", url_tokens(F.col("url")).alias("have")).select("id", "have", F.explode("have").alias("token"))
    hits = (looked_up.join(index, "token").where(F.size(F.array_except("tokens", "have")) == 0)
            .select("id", F.lit(True).alias("hit")).distinct())
    rows = rows.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", explicit_rule(F.col("host"), F.col("path"), explicit))
    said = F.lit(None).cast("string")
    for rule, verdict in explicit.items():
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    return rows.join(hits, "id", "left").select(
        F.col("id").alias(id), "host", "path", "rule",
        F.coalesce(said, F.when(F.col("hit"), "block").otherwise("allow")).alias("verdict"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every stored page.

    The number in a page's path is the id of the document made from it, whose quality
    label says whether the URL led to a good text.
    """
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where("quality IS NOT NULL")
    made = F.expr("try_cast(regexp_extract(url, '://[^?#]*?/([0-9]+)', 1) AS bigint)")
    labelled = pages.withColumn("doc_id", made).join(labels, "doc_id").select(
        url_tokens(F.col("url")).alias("tokens"), (F.col("quality") == 0).alias("bad"))
    return judge(pages, mine_rules(labelled), "page_id", "url")
