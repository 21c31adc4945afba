"""Entity resolution for the plan and option variants of the same underlying fund.

Variants hold the same portfolio, so they share a name and their daily returns match apart from
fees, payouts and rounding. Neither signal is sufficient alone: an AMC may reuse a name, and index
funds with different names have matching returns. Schemes with different known AMCs are never linked.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    trunc,
    when,
    xxhash64,
)

from navmill.functions.finance import simple_return
from navmill.functions.text import strip
from navmill.operators.components import with_component_id
from navmill.operators.joins import join_lookup, with_group_size
from navmill.operators.partitions import repartition_by_key
from navmill.operators.returns import get_returns_with_day_spans
from navmill.operators.schemes import PLANS, with_attributes
from navmill.runtime import ScratchTable, materialize

# Scheme name suffixes that identify a plan or option.
VARIANT_WORDS = (
    "direct",
    "dir",
    "regular",
    "reg",
    "retail",
    "institutional",
    "plan",
    "growth",
    "g",
    "cumulative",
    "idcw",
    "dividend",
    "d",
    "bonus",
    "option",
    "payout",
    "reinvestment",
    "daily",
    "weekly",
    "monthly",
    "quarterly",
    "annual",
)

# Maximum daily fee difference between two plans, about 2.5% a year.
DAILY_FEE_GAP = 1e-4
# To link two schemes, the days with matching returns must meet all three thresholds: a count,
# a share of the days compared, and a share of the shorter history.
MIN_AGREEING_DAYS = 5
MIN_SHARE_OF_COMPARISONS = 0.6
MIN_SHARE_OF_HISTORY = 0.1
# Minimum number of returns before a failure to match implies a distinct fund.
MIN_RETURNS_TO_DIFFER = 20
# Weeks are compared only if all their returns round to the same multiples of this step.
SIGNATURE_STEP = 0.002

_PAIR_KEYS = ["scheme_code", "partner"]


def normalize_fund_name(name_col: str) -> Column:
    """Lowercase a scheme name and strip punctuation, former names, plan and option; null if empty.

    Variant words before the word 'fund', as in 'Dividend Yield Fund', are preserved.
    """
    variant_pattern = f"(?:{'|'.join(VARIANT_WORDS)})"
    name = lower(name_col)
    for pattern, replacement in (
        (r"(?s)\(\s*(?:formerly|erstwhile)\b.*?\)", " "),
        (r"[^\p{L}\p{M}\p{N}]+", " "),
        (rf"(\bfund\b.*?) {variant_pattern}\b.*", "$1"),
        (rf"(?: {variant_pattern}\b)++ ?\z", ""),
    ):
        name = regexp_replace(name, pattern, replacement)
    return nullif(trim(name), lit(""))


def _is_low_precision() -> Column:
    """Check whether both NAVs of a return are quoted to two decimal places rather than four."""
    return (F.round("nav", 2) == col("nav")) & (
        F.round("previous_nav", 2) == col("previous_nav")
    )


def _build_weekly_signatures(
    returns: DataFrame, normalized_schemes: DataFrame
) -> DataFrame:
    """Collect each scheme's NAVs by week as ``steps``, with a blocking key, ``signature``.

    The signature hashes the fund name, dates and quantized returns. The scheme's return count is
    denormalized onto each week as ``returns`` to avoid a lookup during comparison.
    """
    observation = struct(
        "nav_date", "days", "nav", "previous_nav", _is_low_precision().alias("coarse")
    )
    return_hash = xxhash64(
        "nav_date", "days", floor(col("daily_return") / SIGNATURE_STEP + 0.5)
    )
    return_count = F.sum(size("steps")).over(Window.partitionBy("scheme_code"))
    # Plain NAV arrays are much smaller on disk and in shuffles than the derived returns would be.
    packed = struct(
        concat(F.slice("steps.previous_nav", 1, 1), "steps.nav").alias("navs"),
        col("steps.days").alias("days"),
        col("steps.coarse").alias("coarse"),
    )
    return (
        with_attributes(
            get_returns_with_day_spans(returns),
            normalized_schemes,
            "fund_name",
            "house",
        )
        .filter(isnotnull("fund_name"))
        .groupBy("scheme_code", "fund_name", "house", trunc("nav_date", "week"))
        .agg(
            bit_xor(return_hash).alias("rough"),
            sort_array(collect_list(observation)).alias("steps"),
        )
        .withColumns(
            {"signature": xxhash64("fund_name", "rough"), "returns": return_count}
        )
        .select("scheme_code", "house", "returns", "signature", packed.alias("steps"))
    )


def _select_reference_scheme() -> Column:
    """Select the weekly record with the lowest scheme code as the group's reference."""
    return F.min(struct("scheme_code", "steps", "returns"))


def _compare_to_reference(candidates: DataFrame) -> DataFrame:
    """Count each week's returns that match its reference (``model``), excluding self-matches."""

    def get_return_and_error(steps: Column, index: Column) -> tuple[Column, Column]:
        """Compute the return at ``index`` and its error bound due to NAV rounding."""
        nav = get(steps["navs"], index + 1)
        tick_size = when(get(steps["coarse"], index), 0.01).otherwise(0.0001)
        return simple_return(nav, get(steps["navs"], index)), tick_size / nav.cast(
            "double"
        )

    def is_within_tolerance(days: Column, index: Column) -> Column:
        scheme_return, scheme_error = get_return_and_error(col("steps"), index)
        reference_return, reference_error = get_return_and_error(
            col("model.steps"), index
        )
        return (
            F.abs(scheme_return - reference_return)
            <= scheme_error + reference_error + DAILY_FEE_GAP * days
        )

    comparison_columns = {
        "partner": col("model.scheme_code"),
        "shorter_history": least("returns", "model.returns"),
        "compared": size("steps.days"),
        "agreed": size(
            array_remove(transform("steps.days", is_within_tolerance), False)
        ),
    }
    return (
        candidates.withColumns(comparison_columns)
        .filter("scheme_code != partner")
        .drop("model")
    )


def _accumulate_match_evidence(
    comparisons: DataFrame, prior_evidence: DataFrame | None = None
) -> DataFrame:
    """Add each pair's day counts to ``prior_evidence``, setting ``linked`` once thresholds are met."""
    group_keys = [*_PAIR_KEYS, "returns", "shorter_history"]
    day_counts = comparisons.select(
        *group_keys, "compared", "agreed", lit(False).alias("linked")
    )
    if prior_evidence is not None:
        day_counts = day_counts.unionByName(prior_evidence)
    match_threshold = greatest(
        lit(MIN_AGREEING_DAYS),
        MIN_SHARE_OF_COMPARISONS * col("compared"),
        MIN_SHARE_OF_HISTORY * col("shorter_history"),
    )
    sums = (F.sum(name).alias(name) for name in ("compared", "agreed"))
    return (
        day_counts.groupBy(group_keys)
        .agg(*sums, bool_or("linked").alias("linked"))
        .withColumn("linked", col("linked") | (col("agreed") >= match_threshold))
    )


def _match_within_amcs(weeks: DataFrame) -> DataFrame:
    """Link schemes by returns to a ``partner`` in the same AMC, treating missing AMCs as equal.

    Weeks are blocked by signature and AMC and compared with the block's reference, so evidence is
    not diluted as a fund gains variants. However, low-volatility funds share most signatures.
    Unlinked schemes are therefore compared again with a reference chosen from among them, until no
    pairs remain. This takes about one iteration per fund sharing a signature.

    The iteration count grows with the data, so later iterations read only the schemes left unmatched
    by the first and avoid broadcasts. A signature includes its dates, so each window partition
    holds at most one week per scheme of a given name and AMC.
    """
    spark = weeks.sparkSession
    block_window = Window.partitionBy("signature", "house")
    comparison_tables, evidence_tables = (
        cycle([ScratchTable(spark), ScratchTable(spark)]) for _ in range(2)
    )
    is_pending = ~col("linked") & (col("returns") >= MIN_AGREEING_DAYS)

    def compare_weeks(candidates: DataFrame) -> DataFrame:
        with_reference = candidates.select(
            *weeks.columns, _select_reference_scheme().over(block_window).alias("model")
        )
        return next(comparison_tables).hold(_compare_to_reference(with_reference))

    comparisons = compare_weeks(repartition_by_key(weeks, "signature"))
    initial_evidence = materialize(_accumulate_match_evidence(comparisons))
    comparisons = compare_weeks(
        comparisons.join(initial_evidence.filter(is_pending), _PAIR_KEYS, "left_semi")
    )
    evidence = initial_evidence.join(
        comparisons.hint("merge"), "scheme_code", "left_semi"
    )
    while not comparisons.isEmpty():
        evidence = next(evidence_tables).hold(
            _accumulate_match_evidence(comparisons, evidence)
        )
        comparisons = compare_weeks(
            comparisons.join(
                evidence.filter(is_pending).hint("merge"), _PAIR_KEYS, "left_semi"
            )
        )
    return (
        initial_evidence.unionByName(evidence)
        .filter("linked")
        .select(_PAIR_KEYS)
        .distinct()
    )


def _match_schemes_without_amc(weeks: DataFrame, groups: DataFrame) -> DataFrame:
    """Link schemes with no AMC by returns to a ``partner`` that has one, trying every group."""
    has_amc = col("house") != ""
    weeks_without_amc = weeks.filter(~has_amc)
    signatures = materialize(weeks_without_amc.select("signature").distinct())
    candidates = join_lookup(weeks.filter(has_amc), signatures, ["signature"])
    references = (
        candidates.join(groups, "scheme_code")
        .groupBy("signature", "group")
        .agg(_select_reference_scheme().alias("model"))
    )
    return _accumulate_match_evidence(
        _compare_to_reference(
            weeks_without_amc.join(references.hint("merge"), "signature")
        )
    ).filter("linked")


def _cluster_by_prices(schemes: DataFrame, weeks: DataFrame) -> DataFrame:
    """Add the cluster ID ``moves_with``. A group with no AMC merges only into its best match."""
    edges = _match_within_amcs(weeks).toDF("high", "low")
    components = materialize(with_component_id(schemes, edges, "group"))
    groups = components.select("scheme_code", "group").hint("merge")
    best_matches = (
        materialize(_match_schemes_without_amc(weeks, groups))
        .join(groups, "scheme_code")
        .join(groups.toDF("partner", "adopter"), "partner")
        .groupBy("group")
        .agg(F.min(struct(-col("agreed"), "adopter"))["adopter"].alias("adopter"))
    )
    joined = join_lookup(components, best_matches, ["group"], "left")
    return joined.withColumn("moves_with", coalesce("adopter", "group"))


def _cluster_by_name(schemes: DataFrame) -> DataFrame:
    """Add ``fund``, matching schemes with few returns by name and AMC where that is unambiguous."""
    amc = nullif("house", lit(""))
    amc_lookup = schemes.groupBy("fund_name").agg(
        when(F.min(amc) == F.max(amc), F.min(amc)).alias("only_house")
    )
    schemes = join_lookup(schemes, amc_lookup, ["fund_name"], "left")
    schemes = schemes.withColumn("house", coalesce("only_house", "house"))
    price_cluster = when(col("returns") >= MIN_RETURNS_TO_DIFFER, col("moves_with"))
    is_unambiguous = F.min(price_cluster).eqNullSafe(F.max(price_cluster))
    fund_lookup = schemes.groupBy("fund_name", "house").agg(
        when(is_unambiguous, coalesce(F.min(price_cluster), F.min("group"))).alias(
            "only_fund"
        )
    )
    fund = coalesce(when(col("house") == "", col("adopter")), "only_fund", "moves_with")
    return join_lookup(schemes, fund_lookup, ["fund_name", "house"], "left").withColumn(
        "fund", fund
    )


def consolidate_fund_variants(schemes: DataFrame, returns: DataFrame) -> DataFrame:
    """Map each scheme to a ``fund_id``, the lowest scheme code among its fund's variants.

    ``matched_by`` is 'name_and_prices', 'name' if there were too few prices to compare, or
    'none' for an unmatched scheme.
    """
    label_columns = ["fund_name", "scheme_plan", "scheme_option"]
    normalized_columns = {
        "fund_name": normalize_fund_name("scheme_name"),
        "house": lower(strip("amc")),
    }
    normalized_schemes = schemes.withColumns(normalized_columns).select(
        "scheme_code", "house", *label_columns
    )
    normalized_schemes = materialize(normalized_schemes.fillna("", "house"))
    weeks = materialize(_build_weekly_signatures(returns, normalized_schemes))
    return_counts = weeks.select("scheme_code", "returns").distinct().hint("merge")
    price_clusters = _cluster_by_prices(
        normalized_schemes.join(return_counts, "scheme_code", "left"), weeks
    )
    funds = _cluster_by_name(
        materialize(with_group_size(price_clusters, "moves_with", "moving_alike"))
    )
    variant_counts = funds.groupBy("fund").agg(
        F.min("scheme_code").alias("fund_id"), count("*").alias("variants")
    )
    matched_by = (
        when(col("moving_alike") > 1, "name_and_prices")
        .when(col("variants") > 1, "name")
        .otherwise("none")
    )
    return join_lookup(funds, variant_counts, ["fund"]).select(
        "scheme_code",
        "fund_id",
        *label_columns,
        "variants",
        matched_by.alias("matched_by"),
    )


def compute_plan_cost_gap(variants: DataFrame, metrics: DataFrame) -> DataFrame:
    """Estimate the extra annual cost of a fund's Regular plan as Direct minus Regular 3-year CAGR.

    Only Growth options with no price break and the same latest NAV date are compared.
    """
    plan_cagrs = (
        avg(when(col("scheme_plan") == plan, col("cagr_3y"))).alias(
            f"{plan.lower()}_cagr_3y"
        )
        for plan in PLANS
    )
    growth_variants = variants.filter(col("scheme_option") == "Growth")
    # Both tables have one row per scheme, so neither is worth broadcasting.
    valid_metrics = metrics.filter(~col("has_break")).hint("merge")
    return (
        with_attributes(growth_variants, valid_metrics, "latest_nav_date", "cagr_3y")
        .groupBy("fund_id", "fund_name", "latest_nav_date")
        .agg(*plan_cagrs)
        .withColumn("cagr_gap", col("direct_cagr_3y") - col("regular_cagr_3y"))
        .dropna(subset="cagr_gap")
    )
