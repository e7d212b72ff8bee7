"""Per-site class priors for documents, estimated with hierarchical empirical Bayes.

Each document contributes its class probabilities as a soft vote. Votes are aggregated per site at
each level of a hierarchy, such as host and path. Starting from the corpus, each level's mean is
shrunk towards its parent, so sparse sites inherit the parent's prior while large sites rely on
their own data. Each level's shrinkage strength is estimated from its between-site variance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.spread import salted_join
from cardrecon.storage.scratch import materialize_with_metrics

# Quantise votes so that their sums are exact regardless of aggregation order.
_QUANTISATION_SCALE = 1 << 16
# Minimum, fallback and maximum weight of the parent prior, as a pseudo-count of documents.
_LEAST_STRENGTH = 1.0
_USUAL_STRENGTH = 10.0
_MOST_STRENGTH = 1e6


def with_site_priors(df: DataFrame, num_classes: int, num_levels: int) -> DataFrame:
    """Add a `prior` column with each document's leave-one-out class probabilities.

    `df` must be a narrow, materialised table with `row_key`, `votes` (one probability per class, or
    null for no vote) and `site` (one name per level, coarsest first). Null names add no evidence.
    """
    quantised_votes = F.transform(
        "votes", lambda prob: F.rint(prob * _QUANTISATION_SCALE) / _QUANTISATION_SCALE
    )
    own_stats = F.struct(
        F.col("votes").isNotNull().cast("double").alias("count"),
        F.coalesce(quantised_votes, F.array_repeat(F.lit(0.0), num_classes)).alias(
            "sums"
        ),
    )
    votes_df = df.withColumn("own", own_stats)
    leaf_stats_df = votes_df.groupBy("site").agg(
        _aggregate_votes("own", num_classes).alias(f"level_{num_levels}"),
        F.sum(_squared_norm(F.col("own.sums"))).alias("squares"),
    )
    vote_totals = _aggregate_votes(f"level_{num_levels}", num_classes)
    leaf_stats_df, corpus_metrics = materialize_with_metrics(
        leaf_stats_df, "site-votes", tally=F.to_json(vote_totals)
    )
    corpus_stats = F.from_json(
        F.lit(corpus_metrics["tally"]), "count double, sums array<double>"
    )

    sites_df = leaf_stats_df.withColumn("level_0", corpus_stats)
    for level in range(1, num_levels):
        ancestor = F.slice("site", 1, level).alias("ancestor")
        level_stats_df = leaf_stats_df.groupBy(ancestor).agg(
            vote_totals.alias(f"level_{level}")
        )
        sites_df = salted_join(
            sites_df.select("*", ancestor), level_stats_df, "ancestor", "site"
        )
        sites_df = sites_df.drop("ancestor")
    strength_exprs = {
        f"level_{level}": _estimate_prior_strength(level, num_levels)
        for level in range(1, num_levels + 1)
    }
    sites_df, strengths = materialize_with_metrics(
        sites_df, "site-tallies", **strength_exprs
    )

    prior = _smoothed_mean(
        "level_0", F.array_repeat(F.lit(1 / num_classes), num_classes), _LEAST_STRENGTH
    )
    for level in range(1, num_levels + 1):
        strength = float(f"{strengths[f'level_{level}']:.3g}")
        prior = _smoothed_mean(
            f"level_{level}", prior, strength, _has_site_level(level)
        )
    joined_df = salted_join(votes_df, sites_df, "site", "row_key")
    return joined_df.select(*df.columns, prior.alias("prior"))


def _aggregate_votes(stats_col: str, num_classes: int) -> Column:
    sums = F.array(
        *(F.sum(F.col(stats_col)["sums"][index]) for index in range(num_classes))
    )
    return F.struct(F.sum(F.col(stats_col)["count"]).alias("count"), sums.alias("sums"))


def _smoothed_mean(
    stats_col: str,
    parent_prior: Column,
    strength: float,
    include_votes: Column | bool = True,
) -> Column:
    """Return the leave-one-out mean vote, shrunk to `parent_prior` with pseudo-count `strength`."""
    weight = F.lit(include_votes).cast("double")
    other_sums = F.zip_with(
        F.col(stats_col)["sums"], "own.sums", lambda total, own: weight * (total - own)
    )
    other_count = weight * (F.col(stats_col)["count"] - F.col("own.count"))
    return F.zip_with(
        other_sums,
        parent_prior,
        lambda votes, p: (votes + strength * p) / (other_count + strength),
    )


def _estimate_prior_strength(level: int, leaf_level: int) -> Column:
    """Estimate a level's within-site to between-site variance ratio by the method of moments."""
    site_stats = F.col(f"level_{level}")
    parent_stats = F.col(f"level_{level - 1}")
    vote_count = F.col(f"level_{leaf_level}")["count"]

    def weighted_sum(value: Column) -> Column:
        return F.sum(
            F.when(_has_site_level(level) & (vote_count > 0), vote_count * value)
        )

    def mean(stats: Column) -> Column:
        return F.transform(
            stats["sums"], lambda total: F.try_divide(total, stats["count"])
        )

    num_docs = weighted_sum(F.lit(1))
    num_sites = weighted_sum(F.try_divide(F.lit(1), site_stats["count"]))
    between_dof = num_sites - weighted_sum(
        F.try_divide(F.lit(1), parent_stats["count"])
    )
    within_sum_squares = weighted_sum(
        F.try_divide("squares", vote_count) - _squared_norm(mean(site_stats))
    )
    within_variance = F.try_divide(within_sum_squares, num_docs - num_sites)
    between_sum_squares = weighted_sum(
        _squared_norm(
            F.zip_with(mean(site_stats), mean(parent_stats), lambda a, b: a - b)
        )
    )
    effective_size = num_docs - weighted_sum(
        F.try_divide(site_stats["count"], parent_stats["count"])
    )
    between_variance = F.try_divide(
        between_sum_squares - between_dof * within_variance, effective_size
    )
    ratio = F.when(
        between_variance > 1e-12, F.try_divide(within_variance, between_variance)
    ).otherwise(_MOST_STRENGTH)
    clamped_ratio = F.greatest(
        F.least(ratio, F.lit(_MOST_STRENGTH)), F.lit(_LEAST_STRENGTH)
    )
    is_estimable = (between_dof > 0.5) & (num_docs - num_sites > 0.5)
    return F.when(is_estimable, clamped_ratio).otherwise(_USUAL_STRENGTH)


def _has_site_level(level: int) -> Column:
    return F.col("site")[level - 1].isNotNull()


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
