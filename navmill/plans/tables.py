"""Lazy DataFrames derived from a directory of source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navmill.operators import (
    breaks,
    clean_analysis,
    investor_analysis,
    logos,
    prices,
    rankings,
    returns,
    schemes,
)
from navmill.runtime import materialize
from navmill.sources import schemas
from navmill.sources.raw import read_parquet_with_schema


class FundTables:
    """Tables derived from the source files at ``<data_dir>/<table_name>.parquet``.

    Each property is a single Catalyst plan over the raw files, so queries benefit from column
    pruning. Evaluation is lazy unless a property is documented as materialized. For large files,
    daily prices use a separate plan that eagerly reads a small scheme list.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = data_dir.rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the file or directory path of a source table."""
        return f"{self._folder}/{table_name}.parquet"

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw source table, raising an error if a required column is missing."""
        return read_parquet_with_schema(
            self.spark, self.path(table_name), schemas.TABLES[table_name]
        )

    @cached_property
    def navs(self) -> DataFrame:
        """All NAV rows, with permissive type casting."""
        return prices.cast_navs(self.raw("nav_history"))

    @cached_property
    def master(self) -> DataFrame:
        """All scheme master rows, with permissive type casting."""
        return schemes.typed_schemes(self.raw("scheme_master"))

    @cached_property
    def schemes(self) -> DataFrame:
        """The scheme dimension, with one row per scheme."""
        return schemes.build_scheme_dimension(self.master)

    @cached_property
    def universe(self) -> DataFrame:
        """The active Direct Growth schemes."""
        return schemes.fund_universe(self.schemes)

    @cached_property
    def daily_navs(self) -> DataFrame:
        """One price per scheme and date, for all schemes."""
        return prices.daily_navs(self.navs)

    @cached_property
    def daily_prices(self) -> DataFrame:
        """:attr:`daily_navs` without the source row count."""
        return prices.daily_navs(self.navs, counted=False)

    @cached_property
    def universe_navs(self) -> DataFrame:
        """One price per scheme and date, for the universe."""
        return prices.daily_navs(self.navs, self.universe)

    @cached_property
    def daily_returns(self) -> DataFrame:
        """Daily returns for the universe, including schemes with NAV breaks."""
        return returns.daily_returns(
            prices.daily_navs(self.navs, self.universe, counted=False)
        )

    @cached_property
    def breaks(self) -> DataFrame:
        """NAV breaks detected in the universe."""
        return breaks.detect_nav_discontinuities(self.daily_returns)

    @cached_property
    def excluded(self) -> DataFrame:
        """Schemes excluded because of a NAV break."""
        return breaks.excluded_schemes(self.breaks)

    @cached_property
    def clean_returns(self) -> DataFrame:
        """Daily returns for schemes without NAV breaks."""
        return breaks.clean_returns(self.daily_returns)

    @cached_property
    def fund_analytics(self) -> DataFrame:
        """The master table of the clean analysis."""
        return clean_analysis.fund_analytics(self.clean_returns, self.universe)

    def metrics_of(self, selected_schemes: DataFrame) -> DataFrame:
        """Compute investor metrics for ``selected_schemes``."""
        price_stats = investor_analysis.aggregate_price_history(
            prices.daily_navs(self.navs, selected_schemes, counted=False)
        )
        return investor_analysis.compute_scheme_metrics(selected_schemes, price_stats)

    @cached_property
    def investor_metrics(self) -> DataFrame:
        """Investor metrics for the universe, without ranks."""
        return self.metrics_of(self.universe)

    @cached_property
    def active_metrics(self) -> DataFrame:
        """Investor metrics for active schemes across all plans and options."""
        return self.metrics_of(
            schemes.fund_universe(self.schemes, plan=None, option=None)
        )

    @cached_property
    def fund_performance(self) -> DataFrame:
        """Trailing and since-inception returns for the universe."""
        return investor_analysis.fund_performance(self.investor_metrics)

    @cached_property
    def stored_metrics(self) -> DataFrame:
        """:attr:`investor_metrics`, materialized for steps that read it more than once."""
        return materialize(self.investor_metrics)

    @cached_property
    def fund_rankings(self) -> DataFrame:
        """Investor analytics from :attr:`stored_metrics`, with peer ranks and composite score."""
        return rankings.fund_rankings(
            investor_analysis.investor_analytics(self.stored_metrics)
        )

    @cached_property
    def investor_dataset(self) -> DataFrame:
        """Materialized fund rankings with the overall rank added."""
        return rankings.investor_dataset(materialize(self.fund_rankings))

    @cached_property
    def dashboard_funds(self) -> DataFrame:
        """Schemes shown on the dashboard, with metrics but without ranks."""
        clean_metrics = self.investor_metrics.filter(~col("has_break"))
        return prices.exclude_schemes(clean_metrics, self.raw("scheme_blocklist"))

    @cached_property
    def logo_mapping(self) -> DataFrame:
        """The AMC mapping, merged with a previous run's results and materialized."""
        mapping, previous_results = map(self.raw, ("logo_mapping", "logo_progress"))
        return materialize(
            logos.merge_previous_results(
                logos.clean_mapping(mapping), logos.clean_mapping(previous_results)
            )
        )

    def logos_of(self, mapping: DataFrame) -> DataFrame:
        """Resolve logos for the AMCs in ``mapping`` from the stored pages and image responses."""
        return logos.resolve_logos(
            mapping, self.raw("amc_pages"), self.raw("image_responses")
        )
