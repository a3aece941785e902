"""Quality filter made of learned, readable rules.

Each text is described by a few statistics.  From labelled texts, sequential
covering learns an ordered list of rules, each a conjunction of thresholds such
as ``repeat_share > 0.31 AND words <= 412``, that single out low-quality texts:

* a rule grows by the threshold with the largest information gain, counted over
  two thirds of the labelled rows,
* it is then cut back to the prefix that is most precise on the other third,
* rows it covers are set aside, and the next rule is learned on the rest.

The list becomes one Spark ``CASE WHEN`` expression.  Statistics, learning and
filtering use Spark SQL functions only; the driver sees counts per threshold.

Defined cases: a NULL or empty text has zero words and fails the base check;
a NULL label is not used for learning; without usable labels the list is empty
and only the base check rejects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.columns import let, words
from carlot.llm.storage import stored
from carlot.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: What rules may compare, derived from the statistics of one text.
MEASURES = {
    "words": lambda s: s["n_words"].cast("double"),
    "word_length": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
    "symbol_share": lambda s: s["n_symbols"] / F.greatest(s["word_chars"], F.lit(1)),
    "repeat_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
    "repeated_line_share": lambda s: s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
    "words_per_line": lambda s: s["n_words"] / F.greatest(s["n_lines"], F.lit(1)),
}


def _covered_words(hashes: Column) -> Column:
    """Words that lie in a window whose words occur again elsewhere in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, j: F.coalesce(x["h"] == F.get(o, j - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(o, j + 1)["h"], F.lit(False))),
            lambda x: x["i"])))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    repeats = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(hashes) >= WINDOW, repeats).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Struct of counts for one text: words, their characters, symbols, repeated lines and passages.

    ``n_repeat_words`` counts the words inside five-word passages that occur at
    least twice in the text; ``n_dup_lines`` counts non-blank lines equal to an
    earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            _covered_words(h).cast("long").alias("n_repeat_words")))

    def line_counts(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")
    return let(F.struct(let(words(text), counts).alias("w"), let(lines, line_counts).alias("l")), lambda s: F.struct(
        *[s["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")],
        *[s["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")], symbols.alias("n_symbols")))


def base_failed(stats: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated passages."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool
    value: float

    def holds(self, measures: Column) -> Column:
        return measures[self.measure] > self.value if self.above else measures[self.measure] <= self.value

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.value:.6g}"


@dataclass
class RuleList:
    """Ordered rules; a text that meets any of them is rejected by the first that it meets."""

    rules: list[list[Threshold]] = field(default_factory=list)

    def matched(self, stats: Column) -> Column:
        """Number of the first rule that holds, from 1; 0 if none does."""
        if not self.rules:
            return F.lit(0)

        def choose(m: Column) -> Column:
            out = None
            for k, rule in enumerate(self.rules, 1):
                out = (F if out is None else out).when(_all(rule, m), k)
            return out.otherwise(0)
        return let(measures_of(stats), choose)

    def __str__(self) -> str:
        return "\n".join(f"{k}. reject if " + " and ".join(map(str, r)) for k, r in enumerate(self.rules, 1))


def measures_of(stats: Column) -> Column:
    return F.struct(*[f(stats).alias(name) for name, f in MEASURES.items()])


def _all(rule: list[Threshold], measures: Column) -> Column:
    out = F.lit(True)
    for t in rule:
        out = out & t.holds(measures)
    return out


def learn_rules(labelled: DataFrame, text: str = "text", bad: str = "bad", *, max_rules: int = 8,
                max_thresholds: int = 3, cuts: int = 24, min_rows: int = 4, precision: float = 0.9) -> RuleList:
    """Learn a rule list from ``labelled``, whose boolean column ``bad`` marks texts to reject.

    A rule is accepted if at least ``precision`` of the rows it newly covers are
    bad, on the growing and on the pruning rows, and it covers ``min_rows`` bad
    ones.  ``cuts`` quantiles per measure are the candidate thresholds.
    """
    rows = stored(labelled.where(F.col(bad).isNotNull()).select(
        F.col(bad).alias("bad"), (F.pmod(F.xxhash64(text), F.lit(3)) == 0).alias("prune"),
        let(text_statistics(F.col(text)), lambda s: F.when(~base_failed(s), measures_of(s))).alias("m")))
    rows = rows.where("m IS NOT NULL").coalesce(4)
    share = [k / cuts for k in range(1, cuts)]
    points = rows.agg(*[F.percentile_approx(F.col("m")[m], share, 10_000).alias(m) for m in MEASURES]).first()
    seen = {m: sorted(set(points[m] or [])) for m in MEASURES}
    values = {m: [(a + b) / 2 for a, b in zip(v, v[1:])] for m, v in seen.items()}
    found = RuleList()
    if not any(values.values()):
        return found

    def level(measure: str) -> Column:
        """How many candidate thresholds of the measure lie below the row's value."""
        value, below = F.col("m")[measure], F.array(*[F.lit(float(v)) for v in values[measure]])
        return F.struct(F.lit(measure).alias("measure"), F.size(F.filter(below, lambda v: v < value)).alias("level"))
    rows = stored(rows.withColumn("levels", F.array(*[level(m) for m in MEASURES if values[m]])))
    left = rows
    while len(found.rules) < max_rules:
        rule = _grow(left.where(~F.col("prune")), values, max_thresholds)
        if not rule:
            break
        kept = left.agg(*[F.count_if(_all(rule[:k], F.col("m")) & (F.col("bad") == b) & (F.col("prune") == p))
                          .alias(f"n{k}{int(b)}{int(p)}")
                          for k in range(1, len(rule) + 1) for b in (True, False) for p in (True, False)]).first()

        def worth(k: int) -> float:
            return (kept[f"n{k}11"] + 1) / (kept[f"n{k}11"] + kept[f"n{k}01"] + 2)
        k = max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))
        bad_rows, good_rows = kept[f"n{k}11"] + kept[f"n{k}10"], kept[f"n{k}01"] + kept[f"n{k}00"]
        pruning = kept[f"n{k}11"] + kept[f"n{k}01"]
        if bad_rows < min_rows or bad_rows < precision * (bad_rows + good_rows) or kept[f"n{k}11"] < precision * pruning:
            break
        found.rules.append(rule[:k])
        left = left.where(~_all(rule[:k], F.col("m")))
    return found


def _grow(rows: DataFrame, values: dict[str, list[float]], most: int) -> list[Threshold]:
    """Add the threshold with the largest gain until no good row is covered or nothing helps."""
    rule: list[Threshold] = []
    while len(rule) < most:
        counts = (rows.where(_all(rule, F.col("m"))).select("bad", F.explode("levels").alias("at"))
                  .groupBy("at.measure", "at.level").agg(F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n"))
                  .collect())
        by: dict[str, dict[int, tuple[int, int]]] = {}
        for r in counts:
            by.setdefault(r["measure"], {})[r["level"]] = (r["p"], r["n"])
        if not by:
            return rule
        p0, n0 = (sum(x[i] for x in next(iter(by.values())).values()) for i in (0, 1))
        if not p0 or not n0:
            return rule
        best, gain = None, 1e-9
        for measure in sorted(by):
            p = n = 0
            for level, value in enumerate(values[measure]):
                p, n = (a + b for a, b in zip((p, n), by[measure].get(level, (0, 0))))
                for above, (pp, nn) in ((False, (p, n)), (True, (p0 - p, n0 - n))):
                    if pp and (g := pp * (math.log2(pp / (pp + nn)) - math.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = Threshold(measure, above, value), g
        if best is None:
            return rule
        rule.append(best)
    return rule


def labelled_sample(spark: SparkSession, folder: str, most: int) -> DataFrame:
    """Texts and ``bad`` flags of at most ``most`` labelled documents, chosen by a hash of the id."""
    labels = (read_table(spark, folder, "labels", ["doc_id", "quality"]).where("quality IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return docs.join(F.broadcast(labels), "doc_id").select("text", (F.col("quality") == 0).alias("bad"))


def score_quality(spark: SparkSession, folder: str, train_rows: int = 10_000) -> DataFrame:
    """Statistics and verdict of every document of a folder.

    Rules are learned from at most ``train_rows`` labelled documents; the
    statistics and the verdict cover all rows.  ``rule`` is the number of the
    learned rule that rejected a document, 0 if none did.
    """
    rules = learn_rules(labelled_sample(spark, folder, train_rows))
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    return (stats.select("doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
                         base_failed(F.col("s")).alias("base_failed"), rules.matched(F.col("s")).alias("rule"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def keep_good(docs: DataFrame, rules: RuleList, text: str = "text") -> DataFrame:
    """Rows of ``docs`` that pass the base check and meet no rule, with all their columns."""
    return docs.where(let(text_statistics(F.col(text)), lambda s: ~base_failed(s) & (rules.matched(s) == 0)))
