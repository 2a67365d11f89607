"""Experiment analysis jobs. Each returns its result and writes the supporting tables.

Every table has its own directory under ``output``, with one ``run`` partition per period and arms.
``arms`` is always the control arm followed by the test arm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import run_concurrently, materialize
from tallywick.functions.clock import Period
from tallywick.functions.columns import named, sum_columns
from tallywick.operators.events import USER_ATTRIBUTES
from tallywick.operators.experiments import (
    bootstrap,
    calibration,
    comparisons,
    rate_models,
    response,
)
from tallywick.operators.experiments.buckets import bucket_profile, bucket_table
from tallywick.operators.experiments.units import (
    PAIR,
    filter_enrolled,
    pair_arms,
    build_frequency_profile,
    build_unit_table,
)
from tallywick.operators.experiments.user_metrics import metric_values
from tallywick.operators.reshape import union_all
from tallywick.operators.stats.means import welch_test
from tallywick.operators.stats.normality import run_shapiro_wilk_test
from tallywick.operators.stats.samples import to_observations
from tallywick.operators.stats.sampling import sample_exact_per_group
from tallywick.operators.stats.summaries import box_summary, compute_histogram
from tallywick.sources import tables
from tallywick.sources.readers import Source, read_table
from tallywick.sources.schemas import ARM_ACTIONS, FEED, MESSAGES

SEED = 17
# On the full population, a normality test would reject even for negligible deviations.
NORMALITY_SAMPLE_SIZE = 1000


def aa_study(
    spark: SparkSession,
    feed: Source,
    period: Period,
    arms: tuple[int, int],
    output: str,
    sample_size: int = calibration.SAMPLE_SIZE,
    replicates: int = calibration.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Validate the traffic split by measuring the false positive rate on subsamples of two untreated arms.

    Writes ``ctr_histogram`` and ``p_value_histogram``. The p-values are uniform if the split is valid.
    """
    paired_df = pair_arms(
        build_frequency_profile(_load_units(spark, feed, period, arms)), [arms]
    )
    ctr_df = metric_values(paired_df, PAIR, ["ctr"])
    store = _make_result_writer(output, period, arms)

    def run_subsample_tests() -> DataFrame:
        tests_df = materialize(
            calibration.replicate_tests(ctr_df, PAIR, seed, sample_size, replicates)
        )
        store(
            "p_value_histogram",
            compute_histogram(
                to_observations(tests_df, "p_value", PAIR), PAIR, bins=20
            ),
        )
        return tests_df

    def write_ctr_histogram() -> None:
        store("ctr_histogram", compute_histogram(ctr_df, PAIR, ["exp_group"]))

    tests_df, _ = run_concurrently(spark, run_subsample_tests, write_ctr_histogram)
    arm_sizes_df = paired_df.groupBy(*PAIR).agg(
        *named(
            users_a="sum(IF(side = 'a', weight, 0))",
            users_b="sum(IF(side = 'b', weight, 0))",
        )
    )
    return arm_sizes_df.join(
        calibration.false_positive_rate(tests_df, PAIR), list(PAIR)
    ).drop(*PAIR)


def ab_study(
    spark: SparkSession,
    feed: Source,
    period: Period,
    arms: tuple[int, int],
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Compare the click-through rate (CTR) of two arms with six tests, scanning the feed once.

    Writes ``tests``, ``arm_summary``, ``histograms``, ``box_summary``, ``normality``,
    ``buckets`` and the tables of :func:`bootstrap_study`.
    """
    units_df = materialize(_load_units(spark, feed, period, arms))
    bucketed_df = bucket_profile(units_df)
    paired_df = pair_arms(
        bucketed_df.groupBy("exp_group", "likes", "views").agg(*sum_columns("weight")),
        [arms],
    )
    paired_df = materialize(paired_df)
    store = _make_result_writer(output, period, arms)

    def run_tests() -> DataFrame:
        buckets_df = materialize(bucket_table(bucketed_df))
        store("buckets", buckets_df)
        tests_df = comparisons.compare_by_all_methods(
            paired_df, pair_arms(buckets_df, [arms]), PAIR
        )
        tests_df = materialize(tests_df.drop(*PAIR))
        store("tests", tests_df)
        return tests_df

    def write_arm_statistics() -> None:
        store("arm_summary", comparisons.arm_summary(units_df))
        store(
            "normality",
            run_shapiro_wilk_test(sample_units(units_df, seed), "ctr", ["exp_group"]),
        )

    def write_ctr_distributions() -> None:
        metrics_df = metric_values(paired_df, PAIR, ["ctr", "smoothed_ctr"])
        store("histograms", compute_histogram(metrics_df, ["metric"], ["exp_group"]))
        store(
            "box_summary",
            box_summary(metric_values(paired_df, PAIR, ["ctr"]), ["exp_group"]),
        )

    bootstrap_task = partial(_run_bootstrap, paired_df, seed, store)
    return run_concurrently(
        spark, run_tests, write_arm_statistics, write_ctr_distributions, bootstrap_task
    )[0]


def bootstrap_study(
    spark: SparkSession,
    feed: Source,
    period: Period,
    arms: tuple[int, int],
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap each arm's pooled CTR and return histograms of both rates and their difference.

    Writes the histograms to ``bootstrap_histograms``, the replicates to ``bootstrap``, and whether
    the arms' ranges overlap to ``bootstrap_overlap``.
    """
    paired_df = pair_arms(
        build_frequency_profile(_load_units(spark, feed, period, arms)), [arms]
    )
    return _run_bootstrap(paired_df, seed, _make_result_writer(output, period, arms))


def linearization_study(
    spark: SparkSession,
    feed: Source,
    period: Period,
    pairs: Sequence[tuple[int, int]],
    output: str,
) -> DataFrame:
    """Run Welch's t-test on raw CTR and linearized likes per arm pair to compare metric sensitivity.

    Writes histograms of both metrics to ``pair_histograms``.
    """
    arms = list(chain.from_iterable(pairs))
    paired_df = pair_arms(
        build_frequency_profile(_load_units(spark, feed, period, arms)), pairs
    )
    metrics_df = materialize(metric_values(paired_df, PAIR, ["ctr", "lin_likes"]))
    group_cols = [*PAIR, "metric"]
    _make_result_writer(output, period, arms)(
        "pair_histograms", compute_histogram(metrics_df, group_cols, ["exp_group"])
    )
    return welch_test(metrics_df, group_cols).selectExpr(
        *group_cols, "n_a AS n_control", "n_b AS n_test", "statistic", "df", "p_value"
    )


def normality_study(
    spark: SparkSession,
    feed: Source,
    period: Period,
    arms: tuple[int, int],
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Test a sample of each arm's per-user CTR for normality and write the sample to ``normality_sample``."""
    sample_df = materialize(sample_units(_load_units(spark, feed, period, arms), seed))
    _make_result_writer(output, period, arms)("normality_sample", sample_df)
    return run_shapiro_wilk_test(sample_df, "ctr", ["exp_group"])


def mixture_study(
    spark: SparkSession,
    feed: Source,
    period: Period,
    arms: tuple[int, int],
    output: str,
) -> DataFrame:
    """Fit a two-component mixture model per arm to quantify the bimodality a treatment can cause.

    Writes each unit's probability of belonging to the low-CTR component to ``mixture_membership``.
    """
    units_df = materialize(_load_units(spark, feed, period, arms))
    mixture_df = rate_models.fit_mixture(build_frequency_profile(units_df))
    membership_df = rate_models.low_group_probability(units_df, mixture_df)
    _make_result_writer(output, period, arms)("mixture_membership", membership_df)
    return mixture_df


def response_study(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    period: Period,
    arms: tuple[int, int],
    output: str,
    seed: int = SEED,
) -> DataFrame:
    """Estimate heterogeneous treatment effects on CTR from user features.

    The ``model`` rows give the average effect on a user's CTR and its change per standard
    deviation of each feature. The ``held_out`` rows give the observed effect among holdout users,
    grouped by predicted direction. Writes every user's prediction to ``predicted_response``.
    """
    event_logs = (
        read_table(spark, feed, FEED.only(*ARM_ACTIONS.columns, *USER_ATTRIBUTES)),
        read_table(spark, messages, MESSAGES.only("user_id", "receiver_id", "time")),
    )
    features_df = materialize(
        response.build_user_features(*event_logs, period, arms, seed)
    )
    model = response.fit_response_model(features_df)
    predictions_df = response.predict_response(features_df, model)
    _make_result_writer(output, period, arms)("predicted_response", predictions_df)
    effects_by_part = {
        "model": response.feature_effects(spark, model),
        "held_out": response.holdout_effects(predictions_df),
    }
    return union_all(
        df.selectExpr(f"'{part}' AS part", "*") for part, df in effects_by_part.items()
    )


def sample_units(
    units_df: DataFrame, seed: int = SEED, size: int = NORMALITY_SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic per-arm sample of units with at least one view."""
    return sample_exact_per_group(
        units_df.filter("views > 0"), ["exp_group"], "user_id", size, seed
    )


def _run_bootstrap(
    sides: DataFrame, seed: int, store: Callable[[str, DataFrame], None]
) -> DataFrame:
    replicates_df = materialize(
        bootstrap.bootstrap_rates(sides, PAIR, seed).drop(*PAIR)
    )
    histograms_df = bootstrap.replicate_histograms(replicates_df)
    store("bootstrap", replicates_df)
    store("bootstrap_histograms", histograms_df)
    store("bootstrap_overlap", bootstrap.range_overlap(replicates_df))
    return histograms_df


def _load_units(
    spark: SparkSession, feed: Source, period: Period, arms: Sequence[int]
) -> DataFrame:
    return build_unit_table(
        filter_enrolled(read_table(spark, feed, ARM_ACTIONS), period, arms)
    )


def _make_result_writer(
    output: str, period: Period, arms: Iterable[int]
) -> Callable[[str, DataFrame], None]:
    run_id = "_".join(map(str, [period.first_day, period.last_day, "arms", *arms]))
    return lambda table_name, df: tables.write_run(df, f"{output}/{table_name}", run_id)
