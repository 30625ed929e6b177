"""Data cleaning, summary statistics and chart data for the web shop's member records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    substr,
    trim,
    try_divide,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.functions.numeric import (
    all_not_null,
    finite_or_null,
    is_finite,
    zero_if_null,
)
from tallyloom.functions.text import delimited_field
from tallyloom.operators import (
    association,
    cleaning,
    distributions,
    profiling,
    quantiles,
)
from tallyloom.operators.reshape import pivot_table, union_with_labels
from tallyloom.operators.rules import Rule, apply_to_rows, apply_to_values
from tallyloom.plans import job
from tallyloom.sources.reports import Report
from tallyloom.sources.stores import CsvExport
from tallyloom.sources.tables import read_table
from tallyloom.workspace import new_folder

USAGE_MEASURES = ("session_length", "app_time", "site_time", "membership_years")
CATEGORIES = ("sex", "signup_channel")
SIGNUP_CHANNELS = ("app", "referral", "store", "web")
TIER_NAMES = {1: "gold", 2: "silver", 3: "basic"}

# Typical age per tier, used to impute missing ages.
TIER_AGES = {1: 37.0, 2: 29.0}
DEFAULT_AGE = 24.0
MAX_AGE = 100.0


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def age_or_typical(age: ColumnOrName, tier: ColumnOrName) -> Column:
    """Return the age if it is finite, otherwise the tier's typical age."""
    return cleaning.fill_by_group(finite_or_null(age), tier, TIER_AGES, DEFAULT_AGE)


def is_chief(job_title: ColumnOrName) -> Column:
    """Check whether the title contains the substring 'chief', ignoring case. Usable as a value-level rule."""
    return lower(job_title).contains("chief")


def _expiry_year_text() -> Column:
    """Extract the text after the ``MM/`` prefix of ``card_expiry``."""
    return substr("card_expiry", lit(4))


@job
def clean_and_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and recode member records.

    Nulls out invalid times, caps ages, imputes missing values, maps tiers to names, trims job titles and parses card
    expiry years.
    """
    members = _read_members(spark, data_dir)
    members = members.withColumns(
        {name: finite_or_null(name) for name in ("app_time", "age", "site_time")}
    )
    title = coalesce(trim("job_title"), lit("unknown"))
    year = _expiry_year_text()
    return cleaning.fill_with_mean(members, "site_time").select(
        "shopper_id",
        when(col("app_time") > 0, col("app_time")).alias("app_time"),
        when(col("age") > MAX_AGE, MAX_AGE).otherwise(col("age")).alias("age"),
        "site_time",
        cleaning.map_values("tier", TIER_NAMES).alias("tier_name"),
        title.alias("job_title"),
        length(title).alias("title_length"),
        when(year.rlike(r"\A[0-9]{2}\z"), year.cast("int")).alias("expiry_year"),
    )


@job
def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by missing-value pattern to show which columns tend to be missing together."""
    return cleaning.missing_patterns(_read_members(spark, data_dir))


@job
def median_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the current median age of the member's tier, instead of a fixed typical age."""
    age = finite_or_null("age")
    ages = _read_members(spark, data_dir).select(
        "shopper_id", "tier", age.alias("age"), age.isNull().alias("age_imputed")
    )
    return cleaning.fill_with_group_median(ages, "age", ["tier"])


@job
def drop_missing(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 7,
    output_dir: str | None = None
) -> DataFrame:
    """Apply three rules for dropping missing values, publish each result, and return counts of the remaining data."""
    members = _read_members(spark, data_dir).select(
        "shopper_id", "tier", "age", "card_expiry", *USAGE_MEASURES
    )
    cleaned = {
        "complete_rows": members.dropna(),
        "threshold": members.dropna(thresh=threshold),
        "complete_columns": cleaning.drop_incomplete_columns(members),
    }
    published = Report(spark, output_dir).publish_all(cleaned)
    return union_with_labels(
        {rule: cleaning.presence_counts(df) for rule, df in published.items()},
        "rule_name",
    )


@job
def shopper_fact_sheet(
    spark: SparkSession, data_dir: str, *, expiry_year: str = "25"
) -> DataFrame:
    """Summarise the members in a single row: totals, spend statistics, and distinct and conditional counts."""
    spend = finite_or_null("yearly_spend")
    title_stats = (
        _read_members(spark, data_dir)
        .groupBy("job_title")
        .agg(
            count("*").alias("members"),
            count(spend).alias("spenders"),
            F.sum(spend).alias("total"),
            F.min(spend).alias("least"),
            F.max(spend).alias("most"),
            count_if(_expiry_year_text() == expiry_year).alias("expiring"),
        )
    )
    return title_stats.agg(
        zero_if_null(F.sum("members")).alias("row_count"),
        F.sum("total").alias("total_spend"),
        try_divide(F.sum("total"), F.sum("spenders")).alias("mean_spend"),
        F.min("least").alias("min_spend"),
        F.max("most").alias("max_spend"),
        count("job_title").alias("title_count"),
        count_if(isnotnull("job_title") & (col("members") == 1)).alias(
            "single_title_count"
        ),
        zero_if_null(F.sum(when(is_chief("job_title"), col("members")))).alias(
            "chief_count"
        ),
        zero_if_null(F.sum("expiring")).alias("expiring_count"),
    )


@job
def top_email_domains(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the ``k`` most common email domains."""
    domains = _read_members(spark, data_dir).select(
        delimited_field("email", "@", 1).alias("email_domain")
    )
    return profiling.most_frequent(domains, "email_domain", k, "shopper_count")


@job
def rows_at_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members with the highest or lowest yearly spend, including ties."""
    members = _read_members(spark, data_dir).select(
        "shopper_id", "job_title", "yearly_spend"
    )
    return profiling.extreme_rows(
        members.filter(is_finite("yearly_spend")), "yearly_spend"
    )


@job
def pivot_mean_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean yearly spend, with one row per job title and tier and one column per sign-up channel."""
    index = ["job_title", "tier"]
    members = (
        _read_members(spark, data_dir)
        .filter(is_finite("yearly_spend"))
        .filter(all_not_null(*index))
    )
    columns = {channel: channel for channel in SIGNUP_CHANNELS}
    return pivot_table(members, index, "signup_channel", columns, avg("yearly_spend"))


def impute_age(member: Column) -> Column:
    """Return a struct of ``filled_age`` and an ``age_imputed`` flag. Usable as a row-level rule."""
    return struct(
        age_or_typical(member["age"], member["tier"]).alias("filled_age"),
        finite_or_null(member["age"]).isNull().alias("age_imputed"),
    )


@job
def apply_row_functions(
    spark: SparkSession,
    data_dir: str,
    *,
    title_rule: Rule = is_chief,
    row_rule: Rule = impute_age
) -> DataFrame:
    """Apply ``title_rule`` to each job title and ``row_rule`` to each member row, and return the derived columns."""
    members = _read_members(spark, data_dir)
    enriched = apply_to_rows(
        apply_to_values(members, "job_title", title_rule, "is_chief"), row_rule
    )
    return enriched.select("shopper_id", *enriched.columns[len(members.columns) :])


@job
def csv_export_import(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``members`` CSV export with gold-tier members, append all other members, and read it back."""
    members = _read_members(spark, data_dir)
    is_gold = col("tier").eqNullSafe(1)
    columns = ["shopper_id", "email", "address", "job_title", "yearly_spend"]
    export = CsvExport(spark, store_dir or new_folder(spark, "export"), "members")
    export.overwrite(members.filter(is_gold).select(columns))
    export.append(members.filter(~is_gold).select(columns))
    return export.read(members.select(columns).schema)


@job
def histogram_by_label(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute an age histogram for each ``clicked_ad`` label."""
    labelled = _read_members(spark, data_dir).filter(isnotnull("clicked_ad"))
    return distributions.histogram(labelled, "age", bins, ["clicked_ad"])


@job
def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of session length."""
    return distributions.density_curve(_read_members(spark, data_dir), "session_length")


@job
def kernel_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of age and time on site."""
    return distributions.density_surface(
        _read_members(spark, data_dir), "age", "site_time"
    )


@job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) of yearly spend by tier and sex."""
    members = (
        _read_members(spark, data_dir)
        .filter(is_finite("yearly_spend"))
        .filter(all_not_null("tier", "sex"))
    )
    return quantiles.box_plot_stats(members, "yearly_spend", ["tier", "sex"])


@job
def hexbin_counts(
    spark: SparkSession, data_dir: str, *, grid_size: int = 25
) -> DataFrame:
    """Count members in hexagonal bins of app time by years of membership."""
    return distributions.hexagonal_counts(
        _read_members(spark, data_dir), "app_time", "membership_years", grid_size
    )


@job
def pairwise_bins(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute a 2D histogram for each pair of usage measures, grouped by churn label."""
    bin_counts = distributions.pairwise_histograms(
        _read_members(spark, data_dir), USAGE_MEASURES, bins, ["churned"]
    )
    return bin_counts.filter(isnotnull("churned"))


@job
def group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of yearly spend on years of membership for each tier and sign-up channel."""
    group_keys = ["tier", "signup_channel"]
    members = _read_members(spark, data_dir).filter(all_not_null(*group_keys))
    return association.fit_trend_lines(
        members, "membership_years", "yearly_spend", group_keys
    )


@job
def group_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the mean yearly spend per job title with a 95% interval."""
    members = _read_members(spark, data_dir).filter(isnotnull("job_title"))
    intervals = association.mean_confidence_intervals(
        members, "yearly_spend", ["job_title"]
    )
    return intervals.withColumnRenamed("mean_value", "mean_spend")


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between age, yearly spend and the usage measures."""
    return association.correlations(
        _read_members(spark, data_dir), ["age", "yearly_spend", *USAGE_MEASURES]
    )
