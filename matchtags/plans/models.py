"""Learned views of the tags: polarity pre-tagging and match profile clusters.

Both use Spark ML estimators, so fitting and scoring run distributed. Tags are
hashed into a vector of fixed width, so no vocabulary is gathered or cut.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtags.operators.aggregates import GOOD, grouped_count
from matchtags.operators.filters import drop_null
from matchtags.plans.links import distinct_tokens
from matchtags.session import shared_root

MOMENT_COLUMNS = ["export_id", "analyst", "match_ref", "minute", "phase", "zone", "categories", "qualifiers", "polarity"]
PROFILE_WIDTH = 1024
PRIOR_MOMENTS = 50


def tag_features(view: DataFrame) -> DataFrame:
    """Moments with ``_tags``, the prefixed phase, zone, categories and qualifiers, and the ``label``."""

    def prefixed(prefix: str, tags: Column) -> Column:
        return F.coalesce(F.transform(tags, lambda tag: F.concat(F.lit(prefix), tag)), F.array().cast("array<string>"))

    tags = F.concat(
        prefixed("phase:", F.array_compact(F.array("phase"))),
        prefixed("zone:", F.array_compact(F.array("zone"))),
        prefixed("category:", distinct_tokens("categories")),
        prefixed("qualifier:", distinct_tokens("qualifiers")),
    )
    return view.select(*MOMENT_COLUMNS, tags.alias("_tags"), (F.col("polarity") == GOOD).cast("double").alias("label"))


def polarity_pipeline(reg: float = 0.01, iterations: int = 50) -> Pipeline:
    """Hashed tags, then logistic regression on 'bom'."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="_tags", outputCol="features", numFeatures=1 << 18, binary=True),
            LogisticRegression(regParam=reg, maxIter=iterations),
        ]
    )


def fit_polarity_model(view: DataFrame) -> PipelineModel:
    """Fit the polarity model on the given moments.

    The features are persisted for the fit (memory, spilling to disk), since
    each optimiser iteration passes over them; a lost executor's blocks are
    recomputed from the lineage.
    """
    features = tag_features(view).select("_tags", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return polarity_pipeline().fit(features)
    finally:
        features.unpersist()


def score_polarity(model: PipelineModel, view: DataFrame, flag_below: float = 0.2) -> DataFrame:
    """Each moment with the predicted polarity, the probability of 'bom', and a flag when
    the model gives the recorded polarity less than ``flag_below`` probability."""
    scored = model.transform(tag_features(view))
    p_bom = vector_to_array("probability")[1]
    recorded = F.when(F.col("polarity") == GOOD, p_bom).when(F.col("polarity").isNotNull(), 1 - p_bom)
    return scored.select(
        *MOMENT_COLUMNS,
        F.when(F.col("prediction") == 1.0, F.lit("bom")).otherwise(F.lit("mau")).alias("predicted_polarity"),
        p_bom.alias("p_bom"),
        (recorded < flag_below).alias("flagged"),
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: the share of moments whose predicted polarity equals the recorded one."""
    return scored.agg(F.avg((F.col("predicted_polarity") == F.col("polarity")).cast("double")).alias("accuracy"))


def held_out_match(match_ref: str = "match_ref") -> Column:
    """True for a fifth of the matches; all uploads and copies of a match fall on the same side."""
    return F.pmod(F.xxhash64(F.btrim(match_ref)), F.lit(5)) == 0


def polarity_from_tags(view: DataFrame) -> DataFrame:
    """Learn from four fifths of the matches and score every moment.

    ``view`` has ``polarity_known``, false where the tagger gave no readable
    polarity: such moments teach nothing, and are scored but never flagged.
    ``held_out`` marks the moments of matches that were not learned from.
    """
    model = fit_polarity_model(view.filter(F.col("polarity_known") & ~held_out_match()))
    known = view.withColumn("polarity", F.when(F.col("polarity_known"), F.col("polarity")))
    scored = score_polarity(model, known).withColumn("flagged", F.coalesce("flagged", F.lit(False)))
    return scored.withColumn("held_out", held_out_match())


def match_profiles(view: DataFrame, categories: DataFrame) -> DataFrame:
    """Long profile of each match: the share of its moments per phase and per zone, and of
    its category mentions per category, as ``(match_ref, feature, share)``."""

    def shares(df: DataFrame, column: str, prefix: str) -> DataFrame:
        cells = grouped_count(df, ["match_ref", column])
        totals = cells.groupBy("match_ref").agg(F.sum("n").alias("_total"))
        return cells.join(totals, "match_ref").select(
            "match_ref",
            F.concat(F.lit(prefix), F.col(column)).alias("feature"),
            (F.col("n") / F.col("_total")).alias("share"),
        )

    return shares(view, "phase", "phase:").unionByName(shares(view, "zone", "zone:")).unionByName(
        shares(categories, "category", "category:")
    )


def match_profile_clusters(view: DataFrame, categories: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Matches in ``k`` groups of similar phase, zone and category profiles, with their moment counts.

    Shares are hashed into ``PROFILE_WIDTH`` places. A match with few moments
    has extreme shares by chance, so profiles are drawn towards the average one:
    half way at ``PRIOR_MOMENTS`` moments, hardly at all with many.
    """
    shared_root(view.sparkSession)
    view = drop_null(view, "match_ref")
    place = F.pmod(F.xxhash64("feature"), F.lit(PROFILE_WIDTH)).cast("int")
    shares = match_profiles(view, categories).groupBy("match_ref", place.alias("at")).agg(F.sum("share").alias("share"))
    by_place = shares.groupBy("match_ref").agg(F.map_from_entries(F.collect_list(F.struct("at", "share"))).alias("_m"))
    places = F.sequence(F.lit(0), F.lit(PROFILE_WIDTH - 1))
    values = F.transform(places, lambda at: F.coalesce(F.col("_m")[at], F.lit(0.0)))
    sizes = view.groupBy("match_ref").agg(F.count(F.lit(1)).alias("n_moments"))
    data = sizes.join(by_place, "match_ref", "left").select(
        "match_ref",
        "n_moments",
        array_to_vector(F.coalesce(values, F.array_repeat(F.lit(0.0), PROFILE_WIDTH))).alias("_shares"),
    ).checkpoint()
    centred = StandardScaler(inputCol="_shares", outputCol="_from_mean", withMean=True, withStd=False).fit(data).transform(data)
    trust = F.col("n_moments") / (F.col("n_moments") + PRIOR_MOMENTS)
    shrunk = F.transform(vector_to_array("_from_mean"), lambda share: share * trust)
    data = centred.select("match_ref", "n_moments", array_to_vector(shrunk).alias("features")).checkpoint()
    model = KMeans(k=k, seed=seed, predictionCol="cluster").fit(data)
    return model.transform(data).select("match_ref", "cluster", "n_moments")
