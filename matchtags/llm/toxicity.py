"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon is learned twice, from each half of the labelled documents, and the
trees see each half through the other's lexicon, so that words which look toxic
by chance do not convince them. A separate part calibrates the scores.
Language, source and ids are no features.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtags.llm.tables import materialise

WORD = re.compile(r"\w+")
# A word written with digits or signs in place of letters.
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$!*#]+[^\W\d_]")
STEM_LENGTHS = (4, 5, 6)
NEAR_WORDS = 5
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer tu te toi ton ta tes vous votre vos"
    " tú ti tus tuyo usted ustedes vosotros vuestro".split()
)


def lexicon_terms(word: str) -> set[str]:
    """A word and its stems; a stem ends in an asterisk."""
    return {word} | {word[:n] + "*" for n in STEM_LENGTHS if len(word) > n}


class WordTerms(dict):
    """The terms of each word that are in ``lexicon``, each word looked up once."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> set[str]:
        self[word] = found = lexicon_terms(word) & self.lexicon
        return found


def text_features(text: str | None, terms: WordTerms) -> list[float]:
    """Lexicon count, density and closeness to the second person; capitals, punctuation, obfuscation, length."""
    text = text or ""
    words = WORD.findall(text.lower())
    hits = [i for i, w in enumerate(words) if terms[w]]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    count, chars = max(1, len(words)), max(1, len(text))
    return [
        math.log1p(len(hits)),
        len(hits) / count,
        len({words[i] for i in hits}) / count,
        near / max(1, len(hits)),
        sum(map(str.isupper, text)) / chars,
        (text.count("!") + text.count("?")) / count,
        (text.count(".") + text.count(",") + text.count(";")) / count,
        len(OBFUSCATED.findall(text)) / count,
        math.log1p(len(words)),
    ]


def feature_column(text: Column, lexicon: frozenset[str]) -> Column:
    """The features of whole texts as an array column."""

    @F.pandas_udf("array<double>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            terms = WordTerms(lexicon)
            yield pd.Series([text_features(t, terms) for t in texts], dtype=object)

    return of_texts(text)


def _strength(bad: Column, good: Column, all_bad: float, all_good: float) -> Column:
    """Cautious log odds of a term in toxic against clean documents: 1.6 standard errors below the estimate."""
    odds = F.log((bad + 0.5) / all_bad) - F.log((good + 0.5) / all_good)
    return odds - 1.6 * F.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))


def learn_lexicons(labelled: DataFrame, least: float = 1.0) -> list[frozenset[str]]:
    """Words and stems typical of toxic documents, from half 0, from half 1 and from both.

    ``labelled`` has ``text``, ``toxic`` and ``half``. Terms that occur in
    clearly more toxic than clean documents are candidates. They must prove
    themselves again by the number of different surroundings they occur in,
    since copies of one toxic document repeat all of its words, but in the same
    places. The bounded sample of labelled documents bounds the terms.
    """
    halves = (F.col("half") == 0, F.col("half") == 1, F.lit(True))

    def split_counts(frame: DataFrame) -> DataFrame:
        sums = [F.sum(F.when(h, F.col(c)).otherwise(0)).alias(f"{c}{i}") for i, h in enumerate(halves) for c in ("bad", "good")]
        return frame.groupBy("term").agg(*sums)

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"], strict=True):
                counts.update({(t, half, toxic) for w in set(WORD.findall((text or "").lower())) for t in lexicon_terms(w)})
            rows = [(t, h, n * y, n * (1 - y)) for (t, h, y), n in counts.items()]
            yield pd.DataFrame(rows, columns=["term", "half", "bad", "good"])

    sizes = labelled.groupBy("half").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).collect()
    each = {r.half: (r.bad, r.good) for r in sizes}
    totals = [each.get(0, (0, 0)), each.get(1, (0, 0))]
    totals.append((totals[0][0] + totals[1][0], totals[0][1] + totals[1][1]))
    if not all(bad and good for bad, good in totals):
        return [frozenset()] * 3
    counted = split_counts(labelled.mapInPandas(count_terms, "term string, half int, bad long, good long"))
    strength = F.greatest(*[_strength(F.col(f"bad{i}"), F.col(f"good{i}"), *totals[i]) for i in range(3)])
    candidates = frozenset(r.term for r in counted.filter(strength >= least).select("term").collect())

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, terms = set(), WordTerms(candidates)
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"], strict=True):
                words = ["", *WORD.findall((text or "").lower()), ""]
                for i in range(1, len(words) - 1):
                    if found := terms[words[i]]:
                        rows.update((t, f"{words[i - 1]} {words[i + 1]}", half, toxic, 1 - toxic) for t in found)
            yield pd.DataFrame(list(rows), columns=["term", "around", "half", "bad", "good"])

    places = labelled.mapInPandas(surroundings, "term string, around string, half int, bad long, good long").distinct()
    both = places.select("term", "around", F.lit(2).alias("half"), "bad", "good").distinct()
    proven = split_counts(places).drop("bad2", "good2").join(
        both.groupBy("term").agg(F.sum("bad").alias("bad2"), F.sum("good").alias("good2")), "term"
    )
    checks = [(_strength(F.col(f"bad{i}"), F.col(f"good{i}"), *totals[i]) >= least).alias(f"in{i}") for i in range(3)]
    rows = proven.select("term", *checks).collect()
    return [frozenset(r.term for r in rows if r[f"in{i}"]) for i in range(3)]


@dataclass
class ToxicityModel:
    """What is learned: the lexicon, the trees and their calibration; without both classes, one rate for all."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` with ``score``, the chance that a reader calls the text toxic (0 to 1).

        Null and empty texts are scored like a text without words. An existing
        column ``score`` is replaced; all others stay.
        """
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.rate))
        rows = documents.select(F.struct("*").alias("_row"), array_to_vector(feature_column(F.col("text"), self.lexicon)).alias("_features"))
        scored = self.calibration.transform(_margin(self.trees, rows))
        chance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_chance")))
        return scored.select("_row.*", chance.alias("_chance")).withColumn("score", F.col("_chance")).drop("_chance")


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("_margin", vector_to_array("rawPrediction")[1]).drop(
        "rawPrediction", "probability", "prediction"
    )


def train_toxicity(documents: DataFrame, labels: DataFrame, most_labelled: int = 40_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    With more than ``most_labelled`` labels, a sample of about that many is
    used, drawn by a hash of the id. Ids labelled twice count as toxic if one
    label says so; null ids and labels are left out.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = min(1.0, most_labelled / max(1, known.count()))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(8)).cast("int")
    sample = known.filter(draw < int(share * (1 << 20))).withColumn("part", part)
    texts = documents.select("doc_id", "text").join(sample, "doc_id")
    labelled = materialise(texts.select("text", "toxic", (F.col("part") % 2).alias("half"), "part"), "labelled-texts")
    first, second, lexicon = learn_lexicons(labelled)
    # Each half's features come from the other half's lexicon, as a new document's do.
    features = labelled.filter("half = 0").withColumn("_values", feature_column(F.col("text"), second)).unionByName(
        labelled.filter("half = 1").withColumn("_values", feature_column(F.col("text"), first))
    )
    features = features.select((F.col("part") >= 6).alias("calibrates"), F.col("toxic").cast("double").alias("label"), "_values")
    # The trees sample rows by position: one order for the bounded sample makes reruns agree.
    features = materialise(features, "toxicity-features").coalesce(1).sortWithinPartitions("_values", "label", "calibrates")
    features = features.withColumn("_features", array_to_vector("_values"))
    counts = {(r.calibrates, r.label): r["count"] for r in features.groupBy("calibrates", "label").count().collect()}
    rate = sum(n for (_, label), n in counts.items() if label) / max(1, sum(counts.values()))
    if any((part, label) not in counts for part in (False, True) for label in (0.0, 1.0)):
        return ToxicityModel(lexicon, None, None, rate)
    trees = GBTClassifier(featuresCol="_features", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(features.filter("not calibrates"))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="_chance").fit(
        _margin(trees, features.filter("calibrates"))
    )
    return ToxicityModel(lexicon, trees, calibration, rate)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
