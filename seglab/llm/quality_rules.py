"""Document quality from voting rules.

Each rule looks at simple counts of a text and votes good, bad or abstains. Expectation-maximisation over all
documents estimates how often each rule is right, for good and for bad documents apart, without any labels. A document's
posterior probability of being good then decides, instead of a requirement that every rule passes.

All steps are DataFrame expressions. The estimation works on the counts of distinct vote patterns: with r rules there
are at most 3**r of them, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seglab.llm.tables import staged

SPACE = "[\\x20\\x09-\\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Rule name: (measure, votes good up to, votes bad from). Between the two bounds the rule abstains.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.05, 0.3),
    "symbol_runs": ("n_symbol_runs / n_words", 0.05, 0.3),
    "repeats": ("n_repeat_words / n_words", 0.2, 0.4),
    "copied_lines": ("n_dup_lines / n_lines", 0.1, 0.35),
    "shouting": ("n_upper / n_letters", 0.1, 0.4),
    "exclamations": ("n_exclamations / n_words", 0.05, 0.3),
    "few_kinds": ("1 - n_kinds / n_words", 0.6, 0.85),
    "word_length": ("abs(word_chars / n_words - 6)", 3.0, 6.0),
}

#: Prior beliefs about the rate of good votes and how many documents each is worth. They are few, so that the corpus decides
#: how often a rule objects to good documents. One objection alone is then weak evidence: what marks junk is that rules
#: object together. Symbols have two rules for this reason: a long dividing line has many symbols, but in one run.
ON_GOOD = (0.99, 10.0)
ON_BAD = (0.6, 10.0)


def _size_without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts per text; a null text counts as empty and has zeros throughout.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words inside 3-word windows that occur
    twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"))
    words = base.select(
        "doc_id",
        F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        _size_without(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _size_without(F.regexp_replace("text", f"[{SYMBOLS}]+", "#"), "#").cast("long").alias("n_symbol_runs"),
        _size_without(F.col("text"), "!").cast("long").alias("n_exclamations"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_upper"),
    )
    windows = words.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_kinds"),
        F.expr(
            "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),"
            " (w, i) -> struct(xxhash64(w, words[i + 1], words[i + 2]) AS h, i AS i)))"
        ).alias("windows"),
    ).drop("words", "lines")
    repeated = windows.withColumn(
        "places",
        F.expr(
            "sort_array(transform(filter(windows, (w, k) -> w.h <=> get(windows, k - 1).h OR w.h <=> get(windows, k + 1).h),"
            " w -> w.i))"
        ),
    ).drop("windows")
    # A window adds its three words, less those that the window before it has covered.
    covered = "aggregate(transform(places, (p, k) -> least(3, p - coalesce(get(places, k - 1), -3))), 0, (a, n) -> a + n)"
    return repeated.withColumn("n_repeat_words", F.expr(covered).cast("long")).drop("places").withColumn(
        "n_letters", F.col("word_chars")
    )


def votes(measures: DataFrame, rules: dict[str, tuple[str, float, float]] = RULES) -> DataFrame:
    """Add one column per rule: 1 good, 0 bad, null abstains. Texts without words get no votes."""
    return measures.withColumns({
        f"vote_{name}": F.expr(
            f"CASE WHEN n_words = 0 THEN NULL WHEN {measure} <= {good} THEN 1 WHEN {measure} >= {bad} THEN 0 END"
        )
        for name, (measure, good, bad) in rules.items()
    })


def _log_odds(names: list[str], model: dict[str, float]) -> Column:
    """Log odds that a document with these votes is good."""
    total = F.lit(math.log(model["good"] / (1 - model["good"])))
    for n in names:
        right, wrong = model[f"{n}_good"], model[f"{n}_bad"]
        total += F.when(F.col(n) == 1, math.log(right / wrong)).when(F.col(n) == 0, math.log((1 - right) / (1 - wrong))).otherwise(0.0)
    return total


def estimate_rules(voted: DataFrame, names: list[str], rounds: int = 12) -> dict[str, float]:
    """Estimate, by expectation-maximisation, the share of good documents and each rule's rates of good votes.

    ``<rule>_good`` and ``<rule>_bad`` are the probabilities of a good vote on good and on bad documents, given that the
    rule votes; ``ON_GOOD`` and ``ON_BAD`` are their priors and starting values.
    """
    patterns = staged(voted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    model = {"good": 0.85} | {f"{n}_good": ON_GOOD[0] for n in names} | {f"{n}_bad": ON_BAD[0] for n in names}
    for _ in range(rounds):
        good = F.col("n") / (1 + F.exp(-_log_odds(names, model)))
        sums = [F.sum("good").alias("good"), F.sum("n").alias("n")]
        for n in names:
            cast = F.col(n).isNotNull()
            sums += [
                F.sum(F.when(F.col(n) == 1, F.col("good"))).alias(f"{n}_good"),
                F.sum(F.when(cast, F.col("good"))).alias(f"{n}_good_of"),
                F.sum(F.when(F.col(n) == 1, F.col("n") - F.col("good"))).alias(f"{n}_bad"),
                F.sum(F.when(cast, F.col("n") - F.col("good"))).alias(f"{n}_bad_of"),
            ]
        row = patterns.withColumn("good", good).agg(*sums).first()
        total = row["n"] or 0
        model = {"good": ((row["good"] or 0.0) + 1) / (total + 2)}
        for n in names:
            for part, (belief, weight) in (("good", ON_GOOD), ("bad", ON_BAD)):
                model[f"{n}_{part}"] = ((row[f"{n}_{part}"] or 0.0) + weight * belief) / ((row[f"{n}_{part}_of"] or 0.0) + weight)
    return model


def score_quality(docs: DataFrame, min_words: int = 50, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, the posterior ``quality`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those with over half of their words in repeated
    3-word windows; they are never kept. All others are kept when ``quality`` reaches ``threshold``. Null and empty texts
    fail; repeated rows get equal results; an empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    voted = staged(votes(text_measures(docs)), "quality-votes")
    names = [f"vote_{n}" for n in RULES]
    model = estimate_rules(voted, names)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-_log_odds(names, model)))
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= threshold)).alias("kept"), quality.alias("quality"),
    )
