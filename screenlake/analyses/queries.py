"""Entry points that run each analysis on a catalog directory, forwarding any ``options``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from screenlake.analyses import (
    characters,
    estimates,
    genres,
    people,
    readings,
    regions,
    series,
    standard,
    teams,
    titles,
    views,
)
from screenlake.sources.catalog import Catalog
from screenlake.sources.schemas import (
    ACTING_CATEGORIES,
    CREDITS,
    PEOPLE,
    RATINGS,
    TITLES,
)


def titles_in_region(spark: SparkSession, folder: str, region: str = "UA") -> DataFrame:
    """Return the distinct title names available in a region."""
    return standard.titles_in_region(
        Catalog.open(spark, folder).aliases(region=region), region
    )


def people_born_between(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the names of people born in a year range, by default the nineteenth century."""
    return standard.people_born_between(Catalog.open(spark, folder).people(), **options)


def long_titles(
    spark: SparkSession, folder: str, title_type: str = "movie", **options
) -> DataFrame:
    """Return long-running titles, by default movies longer than two hours."""
    filtered_titles = Catalog.open(spark, folder).titles(titleType=title_type)
    return standard.long_titles(filtered_titles, title_type=title_type, **options)


def cast_roles(
    spark: SparkSession, folder: str, categories: Sequence[str] = ACTING_CATEGORIES
) -> DataFrame:
    """Return the characters played by each performer in each title."""
    catalog = Catalog.open(spark, folder)
    credits = catalog.credits(category=categories)
    return standard.cast_roles(catalog.titles(), credits, catalog.people(), categories)


def adult_titles_by_region(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top regions by number of adult title releases."""
    catalog = Catalog.open(spark, folder)
    return standard.adult_titles_by_region(
        catalog.titles(), catalog.aliases(), **options
    )


def series_by_episodes(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top series names by episode count."""
    catalog = Catalog.open(spark, folder)
    return standard.series_by_episodes(catalog.titles(), catalog.episodes(), **options)


def top_titles_by_decade(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top-rated titles per decade, with unknown years as a separate group."""
    catalog = Catalog.open(spark, folder)
    return standard.top_titles_by_decade(catalog.titles(), catalog.ratings(), **options)


def top_titles_by_known_decade(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the top-rated titles per decade, excluding titles with an unknown year."""
    return top_titles_by_decade(spark, folder, keep_unknown=False, **options)


def top_titles_by_genre(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top-rated titles per genre."""
    catalog = Catalog.open(spark, folder)
    return standard.top_titles_by_genre(catalog.titles(), catalog.ratings(), **options)


def top_titles_text_order(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the decade and genre rankings with ratings sorted as raw strings."""
    catalog = Catalog.open(spark, folder)
    return standard.top_titles_text_order(
        catalog.raw(TITLES), catalog.raw(RATINGS), **options
    )


def people_born_between_sql(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the names of people born in a year range, reading from registered views."""
    Catalog.open(spark, folder).register_views([PEOPLE])
    return standard.people_born_between(Catalog.from_views(spark).people(), **options)


def cast_roles_sql(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the characters each performer played in each title, reading from registered views."""
    Catalog.open(spark, folder).register_views([TITLES, CREDITS, PEOPLE])
    catalog = Catalog.from_views(spark)
    return standard.cast_roles(
        catalog.titles(), catalog.credits(), catalog.people(), **options
    )


def sql_over_views(
    spark: SparkSession, folder: str, first: int = 1801, last: int = 1900
) -> DataFrame:
    """Return the roles of people born in a year range, via parameterized SQL on a derived view."""
    return views.run_sql(
        spark,
        Catalog.open(spark, folder),
        views.ROLES_BY_BIRTH_PERIOD,
        parameters={"first": first, "last": last},
        views={"dated_roles": views.DATED_ROLES_VIEW},
        tables=[PEOPLE, CREDITS, TITLES],
    )


def rank_titles_within_period(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute each rated title's rank and percentile within its period."""
    catalog = Catalog.open(spark, folder)
    return titles.rank_titles_within_period(
        catalog.titles(), catalog.ratings(), **options
    )


def weighted_top_movies(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top movies by vote-weighted rating."""
    catalog = Catalog.open(spark, folder)
    movies = catalog.titles(titleType="movie")
    return titles.weighted_top_movies(movies, catalog.ratings(), **options)


def catalog_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate titles, ratings and votes by type, decade and adult flag, with all subtotals."""
    catalog = Catalog.open(spark, folder)
    return titles.catalog_cube(catalog.titles(), catalog.ratings())


def runtime_quartiles(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute exact runtime quartiles per title type and decade."""
    return titles.runtime_quartiles(Catalog.open(spark, folder).titles(), **options)


def title_genre_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each title's genre list into rows, keeping each entry's position."""
    return genres.title_genre_rows(Catalog.open(spark, folder).titles())


def genre_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre's share of titles and vote-weighted rating per decade."""
    catalog = Catalog.open(spark, folder)
    return genres.genre_trends(catalog.titles(), catalog.ratings())


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the co-occurrence count and lift of each genre pair."""
    return genres.genre_pairs(Catalog.open(spark, folder).titles())


def localized_titles(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Select one display name per title for a given region and language."""
    catalog = Catalog.open(spark, folder)
    return regions.localized_titles(catalog.titles(), catalog.aliases(), **options)


def localization_gaps(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return, for each region, the most-voted movies with no alias in that region."""
    catalog = Catalog.open(spark, folder)
    movies = catalog.titles(titleType="movie")
    return regions.localization_gaps(
        movies, catalog.aliases(), catalog.ratings(), **options
    )


def region_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute title counts, catalog coverage and mean rating per region."""
    catalog = Catalog.open(spark, folder)
    return regions.region_profiles(
        catalog.titles(), catalog.aliases(), catalog.ratings()
    )


def person_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's title count, active years, mean rating and main credit category."""
    catalog = Catalog.open(spark, folder)
    return people.person_careers(
        catalog.people(), catalog.credits(), catalog.titles(), catalog.ratings()
    )


def filmographies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's titles, numbered chronologically."""
    catalog = Catalog.open(spark, folder)
    return people.filmographies(catalog.credits(), catalog.titles(), catalog.ratings())


def known_for_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names of each person's best-known titles."""
    catalog = Catalog.open(spark, folder)
    return people.known_for_titles(catalog.people(), catalog.titles())


def director_track_records(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute each director's rating statistics and top-rated title."""
    catalog = Catalog.open(spark, folder)
    return people.director_track_records(
        catalog.crew(), catalog.ratings(), catalog.people(), **options
    )


def cast_age_by_decade(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute cast age statistics per decade and acting category."""
    catalog = Catalog.open(spark, folder)
    credits = catalog.credits(category=ACTING_CATEGORIES)
    return people.cast_age_by_decade(
        credits, catalog.titles(), catalog.people(), **options
    )


def most_played_characters(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top characters by distinct performer count."""
    credits = Catalog.open(spark, folder).credits(category=ACTING_CATEGORIES)
    return characters.most_played_characters(credits, **options)


def co_star_pairs(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find pairs of performers who appear together repeatedly."""
    return teams.co_star_pairs(
        Catalog.open(spark, folder).credits(category=ACTING_CATEGORIES), **options
    )


def recurring_trios(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find groups of three people credited together on multiple movies."""
    catalog = Catalog.open(spark, folder)
    return teams.recurring_trios(
        catalog.credits(), catalog.titles(titleType="movie"), **options
    )


def similar_movies_by_team(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find pairs of movies with nearly identical cast and crew."""
    catalog = Catalog.open(spark, folder)
    movies = catalog.titles(titleType="movie")
    return teams.similar_movies_by_team(catalog.credits(), movies, **options)


def director_favourite_performers(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the performers each director casts most often."""
    catalog = Catalog.open(spark, folder)
    return teams.director_favourite_performers(
        catalog.crew(),
        catalog.credits(category=ACTING_CATEGORIES),
        catalog.ratings(),
        **options
    )


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' episode and season counts, years, runtime and top-rated episode."""
    catalog = Catalog.open(spark, folder)
    return series.series_summary(
        catalog.episodes(), catalog.titles(), catalog.ratings()
    )


def season_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each season's mean rating and votes with those of the previous rated season."""
    catalog = Catalog.open(spark, folder)
    return series.season_ratings(catalog.episodes(), catalog.ratings())


def episode_running_order(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Number episodes in viewing order, with the next episode and a moving average rating."""
    catalog = Catalog.open(spark, folder)
    return series.episode_running_order(
        catalog.episodes(), catalog.ratings(), **options
    )


def series_regulars(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each series' regular cast."""
    catalog = Catalog.open(spark, folder)
    return series.series_regulars(
        catalog.episodes(), catalog.credits(category=ACTING_CATEGORIES), **options
    )


def series_on_air(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count the series that started, ended and were on air in each year."""
    return series.series_on_air(
        Catalog.open(spark, folder).titles(titleType="tvSeries"), **options
    )


def weekly_trending_titles(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top titles by votes gained in each week."""
    catalog = Catalog.open(spark, folder)
    return readings.weekly_trending_titles(
        catalog.readings(), catalog.ratings(), **options
    )


def approx_people_by_genre_decade(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Estimate the number of distinct people in each genre, per decade and overall."""
    catalog = Catalog.open(spark, folder)
    return estimates.approx_people_by_genre_decade(
        catalog.credits(), catalog.titles(), **options
    )


def approx_vote_quantiles(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate the median and upper quantiles of votes per title type."""
    catalog = Catalog.open(spark, folder)
    return estimates.approx_vote_quantiles(
        catalog.titles(), catalog.ratings(), **options
    )


def approx_common_roles(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find frequent roles that account for at least a minimum share of credits."""
    return estimates.approx_common_roles(
        Catalog.open(spark, folder).credits(), **options
    )


def approx_region_overlap(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate the Jaccard similarity between the title sets of each pair of regions."""
    return estimates.approx_region_overlap(
        Catalog.open(spark, folder).aliases(), **options
    )
