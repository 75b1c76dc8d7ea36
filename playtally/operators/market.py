"""Aggregations for the historical market report.

The report has a genre filter. Each function computes results for all filter options at once: all
genres (``is_all``) and each individual genre. Input listings may be raw, typed or incomplete.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    grouping,
    lit,
    min_by,
    nvl,
    sqrt,
    struct,
    when,
)

from playtally.functions.display import format_dollar_millions, whole_number_text
from playtally.functions.sales import round_for_ranking, sum_sales
from playtally.operators.cleaning import normalize_listings
from playtally.operators.ordering import (
    with_row_index,
    prefilter_top_n,
    top_n_per_group,
)
from playtally.schemas import LISTING_SCHEMA, SALES_COLUMNS
from playtally.storage.folders import materialize

# Label of the "all genres" filter option, and row limits for the report's tables.
ALL_GENRES = "Tümü"
TOP_LIST_ROWS = 10
DETAIL_ROWS = 100

GENRE_FILTER_COLUMNS = ("is_all", "choice")

_SUMMARY_DIMENSIONS = ("genre", "platform", "release_year")


class MarketReport(NamedTuple):
    """The four DataFrames that make up the market report."""

    cards: DataFrame
    yearly_sales: DataFrame
    top_publishers: DataFrame
    first_rows: DataFrame


def build_market_report(listings: DataFrame) -> MarketReport:
    """Build KPI cards, yearly sales, top publishers and detail rows for every filter option."""
    yearly_keys = ["genre", "release_year", "platform"]
    publisher_keys = ["genre", "publisher"]
    aggregates = materialize(
        normalize_listings(listings)
        .groupingSets([yearly_keys, publisher_keys], *yearly_keys, "publisher")
        .agg(*_count_and_sales_aggs(), (grouping("publisher") == 1).alias("is_yearly"))
    )
    return MarketReport(
        _compute_kpis_from_aggregates(
            aggregates.filter("is_yearly").drop("is_yearly"), None
        ),
        _sum_sales_by(aggregates, "release_year"),
        _rank_publishers(aggregates, TOP_LIST_ROWS),
        first_rows(listings),
    )


def build_report_page(listings: DataFrame, genre: str | None = None) -> MarketReport:
    """Build the report for one genre, or all genres if None, formatted and sorted for display."""
    report = build_market_report(filter_by_genre(listings, genre))
    label = lit(ALL_GENRES if genre is None else genre)

    def prepare_for_display(df: DataFrame, sort_column: str) -> DataFrame:
        return df.filter("is_all").drop(*GENRE_FILTER_COLUMNS).orderBy(sort_column)

    return MarketReport(
        format_kpi_cards(report.cards.filter("is_all").withColumn("choice", label)),
        prepare_for_display(report.yearly_sales, "release_year"),
        prepare_for_display(report.top_publishers, "pos"),
        prepare_for_display(report.first_rows, "pos"),
    )


def get_genre_filter_options(listings: DataFrame) -> DataFrame:
    """Return the filter options: all genres at ``pos`` 0, then each genre by first appearance."""
    genres = (
        normalize_listings(listings)
        .filter(col("genre").isNotNull())
        .groupBy(col("genre").alias("choice"))
        .agg(F.min("game_rank").alias("first_rank"))
    )
    genre_options = with_row_index(genres, ["first_rank", "choice"]).select(
        lit(False).alias("is_all"), "choice", (col("pos") + 1).cast("int").alias("pos")
    )
    return (
        _create_filter_options_df(listings.sparkSession, [None])
        .withColumn("pos", lit(0))
        .union(genre_options)
    )


def filter_by_genre(listings: DataFrame, genre: str | None) -> DataFrame:
    """Return normalized listings that match ``genre`` exactly, or all listings if it is None."""
    return normalize_listings(
        listings if genre is None else listings.filter(col("genre") == genre)
    )


def compute_kpis(aggregates: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute ``total_games``, ``total_sales``, ``best_year`` and ``top_platform`` per group.

    ``aggregates`` holds ``games`` and ``sales`` by year and platform. The best year has the highest
    sales and the top platform has the most games. Ties resolve to the smallest year or platform.
    """
    year = col("release_year")
    platform = col("platform")
    subtotals = aggregates.groupingSets(
        [[*group_columns, year], [*group_columns, platform]],
        *group_columns,
        year,
        platform,
    ).agg(
        F.sum("games").alias("games"),
        sum_sales(col("sales")).alias("sales"),
        (grouping(year) == 0).alias("is_yearly"),
    )
    year_sort_key = when(
        year.isNotNull(), struct(-round_for_ranking(col("sales")), year)
    )
    platform_sort_key = when(platform.isNotNull(), struct(-col("games"), platform))
    return subtotals.groupBy(*group_columns).agg(
        F.sum(when(col("is_yearly"), col("games"))).alias("total_games"),
        sum_sales(when(col("is_yearly"), col("sales"))).alias("total_sales"),
        min_by(year, year_sort_key).alias("best_year"),
        min_by(platform, platform_sort_key).alias("top_platform"),
    )


def aggregate_sales(df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the row count (``games``) and total ``sales`` per group, in batch or streaming."""
    return df.groupBy(*group_columns).agg(*_count_and_sales_aggs())


def compute_genre_kpis(
    listings: DataFrame, genres: Sequence[str | None] | None = None
) -> DataFrame:
    """Compute KPIs for every filter option, or for ``genres``, where a None entry means all genres.

    The all-genres option and any requested genre get a KPI row even if no listings match.
    """
    return _compute_kpis_from_aggregates(_aggregate_yearly_sales(listings), genres)


def format_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format KPI cards for display."""
    return kpis.select(
        col("choice").alias("selection"),
        (col("total_games") == 0).alias("is_empty"),
        whole_number_text(col("total_games")).alias("games_text"),
        format_dollar_millions(
            whole_number_text(round_for_ranking(col("total_sales")))
        ).alias("sales_text"),
        "best_year",
        "top_platform",
    )


def yearly_sales(listings: DataFrame) -> DataFrame:
    """Sum sales by release year for each filter option."""
    return _sum_sales_by(
        aggregate_sales(normalize_listings(listings), "genre", "release_year"),
        "release_year",
    )


def get_top_publishers(listings: DataFrame, limit: int = TOP_LIST_ROWS) -> DataFrame:
    """Return the top publishers by sales per filter option, breaking ties by name."""
    return _rank_publishers(
        aggregate_sales(normalize_listings(listings), "genre", "publisher"), limit
    )


def get_top_titles(listings: DataFrame, limit: int = TOP_LIST_ROWS) -> DataFrame:
    """Return the top titles by sales across platforms per filter option, breaking ties by name."""
    named_listings = normalize_listings(listings).filter(col("game_name").isNotNull())
    # Pre-aggregation leaves few rows per title, and the next aggregations reuse this partitioning.
    platform_totals = aggregate_sales(
        named_listings, "game_name", "genre", "platform"
    ).repartition("game_name")
    title_totals = (
        _expand_by_filter_option(platform_totals)
        .groupBy(*GENRE_FILTER_COLUMNS, "game_name")
        .agg(
            sum_sales(col("sales")).alias("total_sales"),
            F.sum("games").alias("listings"),
            count_distinct("platform").alias("platforms"),
        )
    )
    top_titles = top_n_per_group(
        title_totals, GENRE_FILTER_COLUMNS, sales_sort_order("game_name"), limit
    )
    return top_titles.select(
        *GENRE_FILTER_COLUMNS,
        "pos",
        "game_name",
        "total_sales",
        "listings",
        "platforms",
    )


def first_rows(listings: DataFrame, limit: int = DETAIL_ROWS) -> DataFrame:
    """Return the first ``limit`` listings in export order for each filter option."""
    # The overall top N is a subset of the per-genre top N, so prefiltering by genre is safe.
    candidates = prefilter_top_n(
        normalize_listings(listings), "genre", "game_rank", limit
    )
    top_listings = top_n_per_group(
        _expand_by_filter_option(candidates),
        GENRE_FILTER_COLUMNS,
        _export_sort_order(),
        limit,
    )
    return top_listings.select(*GENRE_FILTER_COLUMNS, "pos", *LISTING_SCHEMA.names)


def get_top_platform_per_year(listings: DataFrame) -> DataFrame:
    """Return the platform with the most releases per year and its share of that year's sales."""
    platform = col("platform")
    games = col("games")
    sales = col("sales")
    valid_listings = normalize_listings(listings).filter(
        col("release_year").isNotNull() & platform.isNotNull()
    )
    yearly_totals = (
        aggregate_sales(valid_listings, "release_year", "platform")
        .groupBy("release_year")
        .agg(
            F.min(struct(-games, platform, games, sales)).alias("leader"),
            F.sum(games).alias("year_games"),
            sum_sales(sales).alias("year_sales"),
        )
    )
    year_sales = col("year_sales")
    sales_share = when(
        round_for_ranking(year_sales) != 0, col("leader.sales") / year_sales
    )
    return yearly_totals.select(
        "release_year",
        col("leader.platform").alias("top_platform"),
        "leader.games",
        "year_games",
        col("leader.sales").alias("platform_sales"),
        year_sales,
        sales_share.alias("sales_share"),
    )


def compute_publisher_kpis(listings: DataFrame) -> DataFrame:
    """Compute KPIs and the overall sales rank for each publisher."""
    valid_listings = normalize_listings(listings).filter(col("publisher").isNotNull())
    kpi_inputs = valid_listings.withColumns(
        {"games": lit(1), "sales": col("global_sales")}
    )
    ranked_kpis = with_row_index(
        compute_kpis(kpi_inputs, ["publisher"]), sales_sort_order("publisher")
    )
    return ranked_kpis.select(
        "publisher",
        (col("pos") + 1).alias("pos"),
        "total_games",
        "total_sales",
        "best_year",
        "top_platform",
    )


def build_summary_cube(listings: DataFrame) -> DataFrame:
    """Build a cube of listing counts and regional sales over genre, platform and year.

    A listing with a null dimension is counted only in grouping sets that exclude that dimension.
    """
    sales_aggs = [sum_sales(col(name)).alias(name) for name in SALES_COLUMNS]
    base_aggregates = normalize_listings(listings).groupBy(*_SUMMARY_DIMENSIONS)
    base_aggregates = base_aggregates.agg(count("*").alias("games"), *sales_aggs)
    placeholder_df = _create_single_row_df(listings.sparkSession).select(
        lit(0).alias("games")
    )

    is_grouped = {name: grouping(name) == 0 for name in _SUMMARY_DIMENSIONS}
    grouping_set = concat_ws(
        ",", *[when(grouped, name) for name, grouped in is_grouped.items()]
    )
    non_null_dimensions = concat_ws(
        ",", *[when(col(name).isNotNull(), name) for name in is_grouped]
    )
    return (
        base_aggregates.unionByName(placeholder_df, allowMissingColumns=True)
        .cube(*_SUMMARY_DIMENSIONS)
        .agg(grouping_set.alias("subset"), F.sum("games").alias("games"), *sales_aggs)
        .filter(col("subset") == non_null_dimensions)
        .select(
            when(col("subset") == "", "all")
            .otherwise(col("subset"))
            .alias("grouped_by"),
            *_SUMMARY_DIMENSIONS,
            "games",
            *SALES_COLUMNS,
        )
    )


def with_model_metrics(kpis: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add the ``training_rows`` count and prediction ``rmse`` for each filter option."""
    squared_error = (col("prediction") - col("global_sales")) ** 2
    metric_aggs = [
        count("*").alias("training_rows"),
        sqrt(avg(squared_error)).alias("rmse"),
    ]
    metrics = (
        _expand_by_filter_option(predictions)
        .groupBy(*GENRE_FILTER_COLUMNS)
        .agg(*metric_aggs)
    )
    return kpis.join(metrics, list(GENRE_FILTER_COLUMNS), "left").fillna(
        {"training_rows": 0}
    )


def sales_sort_order(tiebreaker: str) -> list[Column]:
    """Return sort expressions for ``total_sales`` descending, then ``tiebreaker`` ascending."""
    return [round_for_ranking(col("total_sales")).desc(), col(tiebreaker).asc()]


def _count_and_sales_aggs() -> list[Column]:
    return [count("*").alias("games"), sum_sales(col("global_sales")).alias("sales")]


def _rank_publishers(aggregates: DataFrame, limit: int) -> DataFrame:
    top_publishers = top_n_per_group(
        _sum_sales_by(aggregates, "publisher"),
        GENRE_FILTER_COLUMNS,
        sales_sort_order("publisher"),
        limit,
    )
    return top_publishers.select(
        *GENRE_FILTER_COLUMNS, "pos", "publisher", "total_sales"
    )


def _export_sort_order() -> list[Column]:
    """Sort by rank, then by the other columns, since raw ranks may be malformed or duplicated."""
    return [col(name).asc_nulls_last() for name in LISTING_SCHEMA.names]


def _aggregate_yearly_sales(listings: DataFrame) -> DataFrame:
    return aggregate_sales(
        normalize_listings(listings), "genre", "release_year", "platform"
    )


def _compute_kpis_from_aggregates(
    aggregates: DataFrame, genres: Sequence[str | None] | None
) -> DataFrame:
    aggregates = _expand_by_filter_option(aggregates)
    if genres is not None:
        genre_names = [genre for genre in genres if genre is not None]
        is_requested = when(col("is_all"), None in genres).otherwise(
            col("choice").isin(genre_names)
        )
        aggregates = aggregates.filter(is_requested)
    placeholder_df = _create_filter_options_df(
        aggregates.sparkSession, [None] if genres is None else genres
    )
    aggregates = aggregates.unionByName(
        placeholder_df.withColumn("games", lit(0)), allowMissingColumns=True
    )
    return compute_kpis(aggregates, GENRE_FILTER_COLUMNS)


def _sum_sales_by(aggregates: DataFrame, column: str) -> DataFrame:
    expanded_df = _expand_by_filter_option(aggregates.filter(col(column).isNotNull()))
    return expanded_df.groupBy(*GENRE_FILTER_COLUMNS, column).agg(
        sum_sales(col("sales")).alias("total_sales")
    )


def _expand_by_filter_option(df: DataFrame) -> DataFrame:
    """Emit each row once for the all-genres option and once for its own genre, if non-null."""
    genre = col("genre")
    is_all_flags = when(genre.isNull(), lit([True])).otherwise(lit([True, False]))
    exploded_df = df.withColumn("is_all", explode(is_all_flags))
    return exploded_df.withColumn(
        "choice", when(col("is_all"), ALL_GENRES).otherwise(genre)
    )


def _create_filter_options_df(
    spark: SparkSession, genres: Sequence[str | None]
) -> DataFrame:
    genre = col("genre")
    return (
        _create_single_row_df(spark)
        .select(explode(lit(list(genres)).cast("array<string>")).alias("genre"))
        .select(
            genre.isNull().alias("is_all"), nvl(genre, lit(ALL_GENRES)).alias("choice")
        )
    )


def _create_single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
