"""The study: do a college's attributes relate to the drink shops near it?

Stages, each a DataFrame function so the routes (local lookup tables, stored service responses, fetched
pages) share them:

1. Listing rows of both sources: the encyclopedia list (preferred) and the directory, whose repeated names
   keep their last row.
2. College snapshot: rows resolved to places, merged to one record per place, located, city filled.
3. Shop snapshot: per college, the nearest twenty searched businesses within ten miles as aligned arrays.
4. Star schema: cities, colleges, shops (plus one unknown shop) and the college-to-shop facts.
5. Analysis: grouped means, the eight correlations, the wide table, pair statistics, histograms, samples and
   map tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catchment.functions.geo import circle_area_km2
from catchment.functions.numbers import parse_currency, parse_grouped_number, price_tier
from catchment.functions.text import token_from_end
from catchment.operators.cubes import any_within, count_within, nearest_candidates
from catchment.operators.dedup import dedup_keep_last, head_per_group
from catchment.operators.keys import Numbered, encode_first_appearance, number_rows
from catchment.operators.layers import chart_series, density_grid, point_layer, shared_points
from catchment.operators.merge import resolve_names, survivorship_merge
from catchment.operators.nested import flatten_nested, nest_by_key
from catchment.operators.radius import cube_density, radius_join
from catchment.operators.sampling import sample_groups, seeded_hash
from catchment.operators.stats import (column_histograms, correlate_means, group_mean, linear_fit,
                                       pair_matrix, stack_pairs)

# The categories the study searched for, compared as whole category aliases.
SEARCHED_CATEGORIES = ["bubbletea", "coffee", "tea"]
# Search radius: ten miles in metres.
SEARCH_RADIUS_M = 16093.0
# Circle drawn around each college on the map: fifteen miles in metres.
MAP_RADIUS_M = 24140.0
# Businesses kept per college, nearest first.
NEARBY_LIMIT = 20
# Heat-map cell size in degrees.
DENSITY_CELL_DEG = 0.01
# Enrollment range kept by the trimmed analysis (exclusive bounds).
TRIM_LOW, TRIM_HIGH = 5000, 90000

SOURCE_RANKS = {"wiki": 1, "directory": 2}
SHOP_FIELDS = ["store_name", "review_count", "rating", "latitude", "longitude", "price",
               "distance_from_college"]
SNAPSHOT_COLUMNS = ["place_id", "normalize_name", "college_city", "enrollment", "url", "tuition",
                    "year_founded", "latitude", "longitude"]
WIDE_NUMERIC = ["enrollment", "tuition", "year_founded", "review_count", "rating", "price",
                "distance_from_college"]

# The eight analyses: (x column, y column); enrollment_trimmed is enrollment inside the trim range.
ANALYSES = [
    ("year_founded", "review_count"),
    ("tuition", "price"),
    ("enrollment", "price"),
    ("enrollment_trimmed", "price"),
    ("tuition", "rating"),
    ("enrollment", "rating"),
    ("tuition", "review_count"),
    ("enrollment", "review_count"),
]

# Chart series: name -> (analysis, inclusive axis limits that only decide whether a point is in view).
CHART_SERIES = {
    "year_founded_vs_review_count": ("year_founded_vs_review_count", {}),
    "tuition_vs_price": ("tuition_vs_price", {}),
    "enrollment_vs_price": ("enrollment_vs_price", {"x": (0, 46000), "y": (1, 2)}),
    "enrollment_vs_price_small": ("enrollment_vs_price", {"x": (0, 5000), "y": (1, 2)}),
    "tuition_vs_rating": ("tuition_vs_rating", {}),
    "enrollment_vs_rating": ("enrollment_vs_rating", {"x": (0, 6000)}),
    "tuition_vs_review_count": ("tuition_vs_review_count", {"x": (0, None)}),
    "enrollment_vs_review_count": ("enrollment_vs_review_count", {"x": (0, None)}),
}


# 1. Listing rows ------------------------------------------------------------------------------------------

def listing_rows(wiki: DataFrame, directory: DataFrame, order_col: str = "row_ord") -> DataFrame:
    """Both listings in one frame with source, source_rank and position ``row_ord``.

    The directory keeps only the last row of each exact name. ``order_col`` may be any orderable column,
    for example a struct of fetch time and position.
    """
    wiki_rows = wiki.select(
        F.lit("wiki").alias("source"), F.lit(SOURCE_RANKS["wiki"]).alias("source_rank"),
        F.col(order_col).alias("row_ord"), "college_name", "college_city", "enrollment",
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("tuition"),
        F.col("year_founded").cast("int").alias("year_founded"))
    last_directory = dedup_keep_last(directory, ["college_name"], order_col)
    directory_rows = last_directory.select(
        F.lit("directory").alias("source"), F.lit(SOURCE_RANKS["directory"]).alias("source_rank"),
        F.col(order_col).alias("row_ord"), "college_name", "college_city", "enrollment", "url", "tuition",
        F.lit(None).cast("int").alias("year_founded"))
    return wiki_rows.unionByName(directory_rows)


# 2. College snapshot --------------------------------------------------------------------------------------

def fill_city(snapshot: DataFrame) -> DataFrame:
    """A missing city becomes the third comma-separated token from the end of the place description."""
    return snapshot.withColumn("college_city",
                               F.coalesce(F.col("college_city"), token_from_end(F.col("normalize_name"), 3)))


def merge_resolved(resolved: DataFrame, extra_first: tuple[str, ...] = ()) -> DataFrame:
    """One record per place: first non-null city, enrollment and year (and ``extra_first``), last
    non-null url and tuition, in (source rank, position) order."""
    return survivorship_merge(resolved, key="place_id", rank_col="source_rank", order_col="row_ord",
                              first_cols=[*extra_first, "college_city", "enrollment", "year_founded"],
                              last_cols=["url", "tuition"])


def college_snapshot(wiki: DataFrame, directory: DataFrame, aliases: DataFrame, gazetteer: DataFrame,
                     order_col: str = "row_ord") -> DataFrame:
    """One row per resolved place with its description, merged attributes, coordinates and city."""
    rows = listing_rows(wiki, directory, order_col)
    resolved = resolve_names(rows, "college_name", aliases).where(F.col("place_id").isNotNull())
    return locate(merge_resolved(resolved), gazetteer)


def locate(merged: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Merged records with their place's description and coordinates, and a city for those without one."""
    places = gazetteer.select("place_id", F.col("description").alias("normalize_name"), "latitude",
                              "longitude")
    located = merged.join(places, on="place_id", how="left")
    return fill_city(located).select(*SNAPSHOT_COLUMNS)


# 3. Shop snapshot -----------------------------------------------------------------------------------------

def matched_categories(categories: Column, wanted: list[str] = SEARCHED_CATEGORIES) -> Column:
    """The wanted categories present in the list, each once, in the wanted order."""
    return F.filter(F.array(*[F.lit(c) for c in wanted]), lambda c: F.array_contains(categories, c))


def searched_businesses(businesses: DataFrame) -> DataFrame:
    """Businesses in a searched category (whole aliases; 'steak' is not 'tea')."""
    wanted = F.array(*[F.lit(c) for c in SEARCHED_CATEGORIES])
    return businesses.where(F.arrays_overlap(F.col("categories"), wanted))


def searchable_points(businesses: DataFrame) -> DataFrame:
    """Searched businesses with both coordinates, as radius-join candidates."""
    return (searched_businesses(businesses)
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("business_id", "name", "review_count", "rating", "price", "latitude", "longitude"))


def nearby_pairs(colleges: DataFrame, businesses: DataFrame, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Every (place, searched business) within the radius, with distance_m; no cap."""
    anchors = colleges.select("place_id", "latitude", "longitude")
    return radius_join(anchors, searchable_points(businesses), radius_m)


def nearest_k(pairs: DataFrame, k: int = NEARBY_LIMIT) -> DataFrame:
    """The k nearest pairs per place, ranked by distance rounded to millimetres, then business id."""
    order = [F.round(F.col("distance_m"), 3).asc(), F.col("business_id").asc()]
    return head_per_group(pairs, ["place_id"], order, k, rank_col="rank")


def nearest_businesses(colleges: DataFrame, businesses: DataFrame, k: int = NEARBY_LIMIT,
                       radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """The k nearest searched businesses within the radius per place, ranked as by ``nearest_k``."""
    anchors = colleges.select("place_id", "latitude", "longitude")
    return nearest_k(nearest_candidates(anchors, searchable_points(businesses), radius_m, k, "place_id", "business_id"), k)


def kept_businesses(colleges: DataFrame, businesses: DataFrame) -> DataFrame:
    """The nearest twenty searched businesses within the radius per college, as snapshot fields."""
    return shop_fields(nearest_businesses(colleges, businesses))


def shop_fields(ranked: DataFrame) -> DataFrame:
    """Ranked pairs of college and business, as snapshot fields."""
    return ranked.select(
        "place_id", F.col("rank").cast("int").alias("position"), F.col("name").alias("store_name"),
        "review_count", "rating", "latitude", "longitude", "price",
        F.col("distance_m").alias("distance_from_college"))


def shop_snapshot(colleges: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per college, the nearest twenty searched businesses within the radius as aligned arrays."""
    anchors = colleges.select("place_id", "normalize_name")
    return nest_by_key(anchors, kept_businesses(colleges, businesses), "place_id", "position", SHOP_FIELDS)


def flatten_shops(snapshot: DataFrame) -> DataFrame:
    """One row per college and kept business; a college without any gives one row of nulls."""
    return flatten_nested(snapshot, ["place_id"], SHOP_FIELDS, position_col="position")


def flat_shops(colleges: DataFrame, kept: DataFrame) -> DataFrame:
    """What ``flatten_shops(shop_snapshot(...))`` returns, straight from the kept businesses: one row per
    college and kept business, and one row of nulls for a college without any."""
    return colleges.select("place_id").join(kept, on="place_id", how="left") \
        .select("place_id", "position", *SHOP_FIELDS)


# 4. Star schema -------------------------------------------------------------------------------------------

class StarSchema:
    """The four study tables of numbered colleges and their kept businesses in long form.

    Each table is built when first used, so a job that needs only the facts never numbers the cities.
    """

    def __init__(self, numbered: DataFrame, flat: DataFrame):
        self._numbered = numbered
        self._flat = flat

    @cached_property
    def cities(self) -> DataFrame:
        return cities_dimension(self._numbered)

    @cached_property
    def colleges(self) -> DataFrame:
        return colleges_dimension(self._numbered, self.cities)

    @cached_property
    def _shops(self) -> tuple[DataFrame, int]:
        return shops_dimension(self._flat)

    @property
    def shops(self) -> DataFrame:
        return self._shops[0]

    @property
    def unknown_shop_id(self) -> int:
        return self._shops[1]

    @cached_property
    def facts(self) -> DataFrame:
        known = self.shops.where(F.col("shop_name").isNotNull())
        return facts_table(self._flat, self._numbered, known, self.unknown_shop_id)


def number_colleges(snapshot: DataFrame) -> Numbered:
    """Snapshot rows numbered 1..n by description (nulls last), then place id."""
    return number_rows(snapshot, [F.col("normalize_name").asc_nulls_last(), F.col("place_id").asc()],
                       "college_id")


def cities_dimension(numbered_colleges: DataFrame) -> DataFrame:
    """Distinct city values, null included, numbered in order of first appearance in college order."""
    cities = encode_first_appearance(numbered_colleges, ["college_city"], "college_id", "city_id")
    return cities.frame.select(F.col("city_id").cast("bigint"), F.col("college_city").alias("city_name"))


def colleges_dimension(numbered_colleges: DataFrame, cities: DataFrame) -> DataFrame:
    """Colleges with their city key and numeric enrollment and tuition."""
    joined = numbered_colleges.join(cities, on=numbered_colleges["college_city"].eqNullSafe(cities["city_name"]),
                                    how="left")
    return joined.select(
        F.col("college_id").cast("bigint"), "normalize_name", F.col("city_id").cast("bigint"),
        parse_grouped_number(F.col("enrollment")).alias("enrollment"), "place_id", "url",
        parse_currency(F.col("tuition")).alias("tuition"), F.col("year_founded").cast("int"),
        "latitude", "longitude")


def shops_dimension(flat_shops: DataFrame) -> tuple[DataFrame, int]:
    """Distinct (name, latitude, longitude) of kept businesses numbered by those values, plus the unknown
    shop as n + 1. Returns the dimension and the unknown shop's id."""
    known = (flat_shops.where(F.col("store_name").isNotNull() & F.col("latitude").isNotNull()
                              & F.col("longitude").isNotNull())
             .select(F.col("store_name").alias("shop_name"), "latitude", "longitude").distinct())
    numbered = number_rows(known, [F.col("shop_name").asc(), F.col("latitude").asc(), F.col("longitude").asc()],
                           "shop_id")
    unknown_id = numbered.count + 1
    spark = flat_shops.sparkSession
    unknown = spark.createDataFrame([(unknown_id, None, None, None)],
                                    "shop_id bigint, shop_name string, latitude double, longitude double")
    dim = numbered.frame.select(F.col("shop_id").cast("bigint"), "shop_name", "latitude", "longitude") \
        .unionByName(unknown)
    return dim, unknown_id


def facts_table(flat_shops: DataFrame, colleges: DataFrame, shop_lookup: DataFrame, unknown_id: int,
                lookup_keys: tuple[str, ...] = ("shop_name", "latitude", "longitude")) -> DataFrame:
    """College-to-shop facts; colleges without shops keep one placeholder row on the unknown shop.

    ``shop_lookup`` maps ``lookup_keys`` to ``shop_id``; pairs it cannot match get the unknown shop.
    """
    flat = flat_shops.join(colleges.select("place_id", "college_id"), on="place_id", how="inner")
    left_keys = {"shop_name": "store_name", "latitude": "latitude", "longitude": "longitude"}
    lookup = shop_lookup.select(*[F.col(k).alias(f"_lk_{k}") for k in lookup_keys], "shop_id")
    cond = [flat[left_keys[k]] == lookup[f"_lk_{k}"] for k in lookup_keys]
    joined = flat.join(lookup, on=cond, how="left")
    return joined.select(
        F.col("college_id").cast("bigint"),
        F.coalesce(F.col("shop_id"), F.lit(unknown_id)).cast("bigint").alias("shop_id"),
        F.col("review_count").cast("bigint"), F.col("rating").cast("double"), "latitude", "longitude",
        price_tier(F.col("price")).cast("int").alias("price"),
        F.col("distance_from_college").cast("double"))


def star_schema(college_snap: DataFrame, shop_snap: DataFrame, numbered: DataFrame | None = None) -> StarSchema:
    """Build the four study tables from the two snapshots.

    ``numbered`` may pass the college snapshot already numbered by ``number_colleges``, which saves
    numbering (and materializing) it a second time.
    """
    numbered = numbered if numbered is not None else number_colleges(college_snap).frame
    return star_schema_from_flat(numbered, flatten_shops(shop_snap))


def star_schema_from_flat(numbered: DataFrame, flat: DataFrame) -> StarSchema:
    """The four study tables from numbered colleges and their kept businesses in long form."""
    return StarSchema(numbered, flat)


def facts_by_shop_name(flat_shops: DataFrame, colleges: DataFrame, shops: DataFrame, unknown_id: int) -> DataFrame:
    """Facts whose shop is looked up by name alone; of several shops with one name the largest id wins."""
    by_name = shops.where(F.col("shop_name").isNotNull()).groupBy("shop_name").agg(F.max("shop_id").alias("shop_id"))
    return facts_table(flat_shops, colleges, by_name, unknown_id, lookup_keys=("shop_name",))


# 5. Analysis ----------------------------------------------------------------------------------------------

def with_trimmed_enrollment(rows: DataFrame) -> DataFrame:
    """Add enrollment_trimmed: the enrollment when inside the trim range, else null."""
    inside = (F.col("enrollment") > TRIM_LOW) & (F.col("enrollment") < TRIM_HIGH)
    return rows.withColumn("enrollment_trimmed", F.when(inside, F.col("enrollment")))


def analysis_rows(colleges: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored colleges joined to their facts, with the trimmed enrollment."""
    rows = colleges.select("college_id", "enrollment", "tuition", "year_founded") \
        .join(facts.select("college_id", "review_count", "rating", "price"), on="college_id", how="inner")
    return with_trimmed_enrollment(rows)


def college_measures(college_snap: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The snapshot's columns to ``keep`` and the colleges' numeric attributes, read from their text."""
    return college_snap.select(*keep, parse_grouped_number(F.col("enrollment")).alias("enrollment"),
                               parse_currency(F.col("tuition")).alias("tuition"), F.col("year_founded").cast("int"))


def measure_rows(college_snap: DataFrame, flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The wide table's college name and seven numeric columns, after the snapshot's columns to ``keep``, from the
    college snapshot and its kept businesses in long form. Every fact resolves to its college, city and shop, so these are exactly the
    wide table's rows for those columns; the id-bearing dimensions are not needed to compute them."""
    colleges = college_measures(college_snap, ["place_id", *[c for c in keep if c != "place_id"], "normalize_name"])
    return colleges.join(flat, on="place_id", how="inner").select(
        *keep, "normalize_name", "enrollment", "tuition", "year_founded", F.col("review_count").cast("bigint"),
        F.col("rating").cast("double"), price_tier(F.col("price")).cast("int").alias("price"),
        F.col("distance_from_college").cast("double"))


def analysis_rows_from_flat(college_snap: DataFrame, flat: DataFrame) -> DataFrame:
    """The same rows as ``analysis_rows`` of the stored tables, from the college snapshot and its kept
    businesses in long form."""
    return with_trimmed_enrollment(measure_rows(college_snap, flat))


def means_of_rows(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Mean y per group, analysis and distinct x, all eight analyses from one scan."""
    pairs = [(f"{x}_vs_{y}", F.col(x), F.col(y)) for x, y in ANALYSES]
    return group_mean(stack_pairs(rows, pairs, groups), [*groups, "analysis"])


def analysis_means(colleges: DataFrame, facts: DataFrame) -> DataFrame:
    """Mean y per analysis and distinct x of the stored colleges and facts."""
    return means_of_rows(analysis_rows(colleges, facts))


def correlations(means: DataFrame) -> DataFrame:
    """The eight correlations of x with the mean of y, one unweighted point per distinct x."""
    names = F.create_map(*[v for x, y in ANALYSES for v in (F.lit(f"{x}_vs_{y}"), F.array(F.lit(x), F.lit(y)))])
    corr = correlate_means(means)
    return corr.select("analysis", names[F.col("analysis")][0].alias("x_column"),
                       names[F.col("analysis")][1].alias("y_column"), "n", "r", "r_squared")


def all_analyses(spark) -> DataFrame:
    """The analysis names with their columns, so analyses without any point still report a row."""
    return spark.createDataFrame([(f"{x}_vs_{y}", x, y) for x, y in ANALYSES],
                                 "analysis string, x_column string, y_column string")


def study_correlations(colleges: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per analysis: n points, Pearson r and r squared, from the stored colleges and facts."""
    return correlations_of_means(analysis_means(colleges, facts))


def correlations_of_means(means: DataFrame) -> DataFrame:
    """One row per analysis, analyses without points included."""
    corr = correlations(means).drop("x_column", "y_column")
    return (all_analyses(means.sparkSession).join(corr, on="analysis", how="left")
            .select("analysis", "x_column", "y_column",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "r", "r_squared"))


def wide_table(schema: StarSchema) -> DataFrame:
    """Facts with their college, city and shop, as three text and seven numeric columns."""
    c, ci, s, f = schema.colleges, schema.cities, schema.shops, schema.facts
    joined = (f.join(c.select("college_id", "normalize_name", "city_id", "enrollment", "tuition", "year_founded"),
                     on="college_id", how="inner")
              .join(ci, on="city_id", how="inner")
              .join(s.select("shop_id", "shop_name"), on="shop_id", how="inner"))
    return joined.select("normalize_name", "city_name", "shop_name", "enrollment", "tuition", "year_founded",
                         "review_count", "rating", "price", "distance_from_college")


def pair_plot(wide: DataFrame) -> DataFrame:
    """n and r of every pair of the wide table's numeric columns."""
    return pair_matrix(wide, WIDE_NUMERIC)


def histograms(wide: DataFrame) -> DataFrame:
    """Ten equal-width bins per numeric column of the wide table."""
    return column_histograms(wide, WIDE_NUMERIC, bins=10)


def distance_review_rows(wide: DataFrame) -> DataFrame:
    """All rows with name, distance and review count, numbered in (name, distance, reviews) order."""
    rows = wide.where(F.col("normalize_name").isNotNull() & F.col("review_count").isNotNull()
                      & F.col("distance_from_college").isNotNull()) \
        .select("normalize_name", "distance_from_college", "review_count")
    numbered = number_rows(rows, [F.col("normalize_name").asc(), F.col("distance_from_college").asc(),
                                  F.col("review_count").asc()], "position")
    return numbered.frame.select(F.col("position").cast("bigint"), "normalize_name", "distance_from_college",
                                 "review_count")


def distance_sample(wide: DataFrame, seed: int = 42, n_groups: int = 5, per_group: int = 5) -> DataFrame:
    """A seeded sample of up to five colleges with up to five rows each: distance against reviews."""
    pop = wide.where(F.col("normalize_name").isNotNull() & F.col("review_count").isNotNull()
                     & F.col("distance_from_college").isNotNull())
    key = seeded_hash(seed, *[F.col(c) for c in pop.columns])
    picked = sample_groups(pop, "normalize_name", key, n_groups, per_group)
    # At most n_groups * per_group rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col("normalize_name").asc(), F.col("distance_from_college").asc(),
                       F.col("review_count").asc(), F.col("_order").asc())
    return picked.select(F.row_number().over(w).cast("int").alias("position"),
                         F.col("normalize_name").alias("series"),
                         F.col("distance_from_college").alias("x"), F.col("review_count").alias("y"))


def shuffled_positions(snapshot: DataFrame, seed: int = 42) -> DataFrame:
    """Snapshot places in the seeded order md5(seed:place_id), numbered from 1."""
    keyed = snapshot.select("place_id", seeded_hash(seed, F.col("place_id")).alias("_h"))
    numbered = number_rows(keyed, [F.col("_h").asc(), F.col("place_id").asc()], "position")
    return numbered.frame.select(F.col("position").cast("bigint"), "place_id")


def map_layers(colleges: DataFrame, shops: DataFrame) -> DataFrame:
    """College points, their catchment circles, and shop points."""
    return (point_layer(colleges, "college", "college_id", "normalize_name")
            .unionByName(point_layer(colleges, "catchment", "college_id", "normalize_name",
                                     radius_m=MAP_RADIUS_M))
            .unionByName(point_layer(shops, "shop", "shop_id", "shop_name", require_label=True)))


def shop_density(shops: DataFrame) -> DataFrame:
    """Distinct shops per 0.01-degree cell."""
    return density_grid(shops, DENSITY_CELL_DEG)


def shared_shops(facts: DataFrame, shops: DataFrame) -> DataFrame:
    """Shops near more than one college, with their names."""
    known = shops.where(F.col("shop_name").isNotNull()).select("shop_id", "shop_name")
    shared = shared_points(facts.join(known.select("shop_id"), on="shop_id", how="left_semi"),
                           "shop_id", "college_id", "colleges")
    return shared.join(known, on="shop_id", how="inner")


def catchment_density(colleges: DataFrame, businesses: DataFrame, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Per college: searched shops within the radius without the cap, and shops per square kilometre.

    Business ids and place ids must be unique in their tables.
    """
    counts = count_within(colleges, searchable_points(businesses), radius_m, "place_id").withColumnRenamed("points", "shops")
    out = colleges.select("college_id", "place_id").join(counts, on="place_id", how="left")
    shops = F.coalesce(F.col("shops"), F.lit(0)).cast("bigint")
    return out.select(F.col("college_id").cast("bigint"), "place_id", shops.alias("shops"),
                      (shops / F.lit(circle_area_km2(radius_m))).alias("per_km2"))


def approx_nearby_counts(colleges: DataFrame, businesses: DataFrame, radius_m: float = SEARCH_RADIUS_M,
                         cube_m: float = 500.0) -> DataFrame:
    """Estimated searched shops within the radius per college, from shop counts per small cube.

    Shops are first reduced to one row per occupied ``cube_m`` cube with its count and centre of mass;
    the radius join then runs against cubes instead of shops and a cube counts fully when its centre of
    mass is in range. The cube table is bounded by the area covered, not by the number of shops.
    """
    cubes = cube_density(searchable_points(businesses), "latitude", "longitude", cube_m) \
        .withColumnRenamed("points", "_points")
    anchors = colleges.select("place_id", "latitude", "longitude")
    sums = radius_join(anchors, cubes, radius_m).groupBy("place_id").agg(F.sum("_points").alias("_est"))
    out = colleges.select("college_id", "place_id").join(sums, on="place_id", how="left")
    return out.select(F.col("college_id").cast("bigint"),
                      F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("shops_estimate"))


def colleges_without_shops(colleges: DataFrame, businesses: DataFrame) -> DataFrame:
    """Colleges with no searched business in range, including those without coordinates."""
    with_shops = any_within(colleges, searchable_points(businesses), SEARCH_RADIUS_M, "place_id")
    return colleges.join(with_shops, on="place_id", how="left_anti") \
        .select(F.col("college_id").cast("bigint"), "place_id", "normalize_name")


def chart_points(means: DataFrame) -> DataFrame:
    """Chart series of the analyses' means with the in-view flag."""
    points = means.where(F.col("mean_y").isNotNull()).withColumnRenamed("mean_y", "y")
    return chart_series(points, CHART_SERIES)


def trimmed_price_fit(means: DataFrame) -> DataFrame:
    """Least-squares line of mean price on enrollment over the trimmed range."""
    pts = means.where((F.col("analysis") == "enrollment_trimmed_vs_price") & F.col("mean_y").isNotNull())
    fit = linear_fit(pts, "x", "mean_y")
    return fit.select(F.lit("enrollment_trimmed").alias("x_column"), F.lit("price").alias("y_column"),
                      "n", "slope", "intercept", "r_squared")
