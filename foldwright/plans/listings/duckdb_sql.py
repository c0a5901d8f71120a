"""Reference DuckDB SQL used by tests to verify the listing queries."""

from foldwright.plans.quantile_sql import BIN_NUMBER, QUANTILE_EDGES
from foldwright.plans.score_sql import MODEL_AGREEMENT

_CLASSES = ("low", "medium", "high")
_CATEGORICAL_COLUMNS = (
    "display_address",
    "manager_id",
    "building_id",
    "street_address",
)
_NUMERIC_COLUMNS = ("bathrooms", "bedrooms", "latitude", "longitude", "price")
_IS_TRAIN = "interest_level IS NOT NULL"
_LABEL = (
    "CASE interest_level WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 END"
)
_FOLD = "(('0x' || md5(listing_id::VARCHAR)[:8])::BIGINT % 5)::INT"
_TARGET_SHARES = {
    "low": "if(source = 'train', 0.694683, 0.69195995)::DOUBLE",
    "medium": "if(source = 'train', 0.227529, 0.23108864)::DOUBLE",
    "high": "if(source = 'train', 0.077788, 0.07695141)::DOUBLE",
}


def _format_each(template: str, items) -> str:
    return ", ".join(template.format(item) for item in items)


def _train_edges_sql(column: str, num_bins: int, table: str = "listings") -> str:
    return QUANTILE_EDGES.format(
        value=column, parts=num_bins, rows=f"{table} WHERE {_IS_TRAIN}"
    )


def _bin_number_sql(column: str, edges: str) -> str:
    in_range = f"{column} > {edges}[1] AND {column} <= {edges}[-1]"
    return f"if({_IS_TRAIN} OR {in_range}, {BIN_NUMBER.format(value=column, edges=edges)}, NULL)"


def _prior_correction_sql(scores_sql: str) -> str:
    """Build SQL for 20 prior-correction passes over a query with model, listing_id and source."""
    normalized = _format_each("{0} / (low + medium + high) AS {0}", _CLASSES)
    scaled = ", ".join(
        f"coalesce({name} * {target} / nullif(avg({name}) OVER (PARTITION BY model, source), 0), 0)"
        f" AS {name}"
        for name, target in _TARGET_SHARES.items()
    )
    ctes = [
        f"pass0 AS MATERIALIZED (SELECT * REPLACE ({normalized}) FROM ({scores_sql}))"
    ]
    ctes += [
        f"pass{i + 1} AS MATERIALIZED "
        f"(SELECT * REPLACE ({normalized}) FROM (SELECT * REPLACE ({scaled}) FROM pass{i}))"
        for i in range(20)
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM pass20"


# DuckDB measures edit distance in bytes, so each pair's characters are first mapped to ASCII.
TEXT_FEATURES = r"""
WITH texts AS (
    SELECT listing_id, coalesce(description, '') AS text, features, photos,
           regexp_extract_all(coalesce(street_address, ''), '(?s).') AS street,
           regexp_extract_all(coalesce(display_address, ''), '(?s).') AS display,
           list_sort(list_distinct(street || display)) AS alphabet
    FROM listings
)
SELECT listing_id, length(text)::INT AS chars,
       (len(string_split(text, '!')) - 1)::INT AS exclaim,
       100 * exclaim / nullif(chars, 0) AS shock,
       len(string_split(text, ' '))::INT AS num_description_words,
       len(regexp_extract_all(text, '\p{Lu}'))::INT AS upper_case,
       100 * upper_case / nullif(chars, 0) AS upper_percent,
       (len(string_split(text, '<br /><br />')) - 1)::INT AS num_lines,
       contains(text, '@')::INT AS num_email,
       levenshtein(
           array_to_string([''] || [chr(list_position(alphabet, c)) FOR c IN street], ''),
           array_to_string([''] || [chr(list_position(alphabet, c)) FOR c IN display], '')
       )::INT AS address_distance,
       coalesce(len(photos), 0)::INT AS num_photos, coalesce(len(features), 0)::INT AS num_features,
       (num_photos = 0)::INT AS nophoto,
       coalesce(list_contains([lower(tag) FOR tag IN features], 'elevator'), false)::INT AS elevator
FROM texts
"""

CALENDAR_FEATURES = """
SELECT listing_id, month(created)::INT AS month, year(created) || '_' || month(created) yearmonth,
       (isodow(created) - 1)::INT AS day, (isodow(created) >= 6)::INT AS weekend,
       (isodow(created) = 5)::INT AS friday
FROM listings
"""

_ROTATION = """
latitude * cos(radians({0})) + longitude * sin(radians({0})) AS rot{0}_x,
longitude * cos(radians({0})) - latitude * sin(radians({0})) AS rot{0}_y"""

POLAR_ROTATIONS = f"""
SELECT listing_id, sqrt(x * x + y * y) AS rho, atan2(y, x) AS phi,
       {_format_each(_ROTATION, (15, 30, 45, 60))}
FROM (SELECT *, latitude - 40.78222222 AS x, longitude + 73.96527777 AS y FROM listings)
"""

IMAGE_FEATURES = """
WITH times AS (
    SELECT listing_id, if(max(time_stamp) < 1475280000, 1478129766, max(time_stamp)) AS time_stamp
    FROM listing_images GROUP BY listing_id
)
SELECT listing_id, time_stamp,
       (((SELECT max(time_stamp) FROM times) - time_stamp) // 86400)::INT AS img_days_passed,
       month(moment)::INT AS img_date_month, week(moment)::INT AS img_date_week,
       day(moment)::INT AS img_date_day, (isodow(moment) - 1)::INT AS img_date_dayofweek,
       dayofyear(moment)::INT AS img_date_dayofyear, hour(moment)::INT AS img_date_hour,
       1 + (day(moment) >= 10)::INT + (day(moment) >= 20)::INT AS img_date_month_third
FROM listings
LEFT JOIN (SELECT *, make_timestamp(time_stamp * 1000000) AS moment FROM times) USING (listing_id)
"""

PRICE_FEATURES = """
SELECT listing_id, bedrooms_med, bedrooms_med - price AS bedrooms_value,
       price / nullif(bedrooms, 0) AS price_t, bedrooms + bathrooms AS layout,
       (bathrooms <> floor(bathrooms))::INT AS halfbr, (bedrooms > 4)::INT AS toobig
FROM listings
LEFT JOIN (SELECT bedrooms, median(price) AS bedrooms_med FROM listings GROUP BY bedrooms)
USING (bedrooms)
"""

_DISTRICTS = (
    ("manhattan", 40.728333, -73.994167),
    ("brooklyn", 40.67822, -73.952222),
    ("bronx", 40.837222, -73.886111),
    ("queens", 40.75, -73.866667),
    ("staten", 40.576281, -74.144839),
)
_DISTANCE_MILES = """
60 * sqrt(({0[1]} - latitude) ** 2 + (({0[2]} - longitude) * cos(radians(41))) ** 2)
AS distance_{0[0]}"""

DISTANCES = f"""
SELECT listing_id, sqrt((latitude - north) ** 2 + (longitude - east) ** 2) AS distance,
       {_format_each(_DISTANCE_MILES, _DISTRICTS)}
FROM listings,
     (SELECT median(latitude) AS north, median(longitude) AS east FROM listings WHERE {_IS_TRAIN})
"""

QUANTILE_BINS = f"""
WITH timed AS (
    SELECT listing_id, interest_level, longitude, time_stamp, price / nullif(bedrooms, 0) AS price_t
    FROM listings JOIN ({IMAGE_FEATURES}) USING (listing_id)
)
SELECT listing_id, {_bin_number_sql("longitude", "east.edges")} AS longitude_bin,
       {_bin_number_sql("time_stamp", "times.edges")} AS time_stamp_bin,
       if({_IS_TRAIN}, {BIN_NUMBER.format(value="price_t", edges="train_rent.edges")},
          {BIN_NUMBER.format(value="price_t", edges="test_rent.edges")}) AS price_t_bin
FROM timed, {_train_edges_sql("longitude", 20)} east, {_train_edges_sql("time_stamp", 20, "timed")} times,
     {_train_edges_sql("price_t", 7, "timed")} train_rent,
     {QUANTILE_EDGES.format(value="price_t", parts=7, rows=f"timed WHERE NOT {_IS_TRAIN}")}
     AS test_rent
"""

GRID_CELLS = f"""
SELECT *, (dense_rank() OVER (ORDER BY grid NULLS FIRST) - 1)::INT AS grid_code
FROM (
    SELECT listing_id, chr(97 + {_bin_number_sql("longitude", "east.edges")})
                       || chr(97 + {_bin_number_sql("latitude", "north.edges")}) AS grid
    FROM listings, {_train_edges_sql("longitude", 12)} east, {_train_edges_sql("latitude", 12)} north
)
"""

EXPECTED_PRICE = f"""
WITH prefixes AS (
    SELECT listing_id, interest_level, price, depth::INT AS matched,
           [bedrooms::TEXT, bathrooms::TEXT, coalesce(len(features), 0)::TEXT, grid][:depth]
               ::VARCHAR AS prefix
    FROM listings JOIN ({GRID_CELLS}) USING (listing_id), range(5) AS depths(depth)
),
modes AS (
    SELECT prefix, price AS exp_price FROM prefixes WHERE {_IS_TRAIN} AND price IS NOT NULL
    GROUP BY prefix, price
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, price) = 1
)
SELECT listing_id, matched, exp_price, price - exp_price AS overprice
FROM listings LEFT JOIN (
    SELECT listing_id, max(matched) AS matched, arg_max(exp_price, matched) AS exp_price
    FROM prefixes JOIN modes USING (prefix) GROUP BY listing_id
) USING (listing_id)
"""

LABEL_CODES = f"""
SELECT listing_id, {_format_each("dense_rank() OVER (ORDER BY {0} NULLS FIRST) - 1 {0}_code", _CATEGORICAL_COLUMNS)}
FROM listings
"""

COUNT_CODES = f"""
SELECT listing_id, {_format_each("count(*) OVER (PARTITION BY {0}) AS {0}_count", _CATEGORICAL_COLUMNS)}
FROM listings
"""

_IMPUTED_SHARE = """
if(fold IS NULL, coalesce({0}, avg({0}) FILTER (fold IS NOT NULL) OVER ()), {0}) AS manager_{0}"""

MANAGER_SHARES = f"""
WITH folded AS (
    SELECT listing_id, manager_id, interest_level, if({_IS_TRAIN}, {_FOLD}, NULL) AS fold
    FROM listings
)
SELECT listing_id, fold, {_format_each(_IMPUTED_SHARE, _CLASSES)}
FROM (
    SELECT own.listing_id, own.fold,
           {_format_each("avg((pool.interest_level = '{0}')::INT) AS {0}", _CLASSES)}
    FROM folded own LEFT JOIN folded pool
    ON own.manager_id = pool.manager_id AND pool.fold <> coalesce(own.fold, -1)
    GROUP BY ALL
)
"""

_TEST_WINDOW = f"FILTER (NOT {_IS_TRAIN}) OVER ()"
_STANDARD_SCORE = f"""
({{0}} - avg({{0}}) {_TEST_WINDOW})
/ if(min({{0}}) {_TEST_WINDOW} = max({{0}}) {_TEST_WINDOW}, 1, stddev_pop({{0}}) {_TEST_WINDOW})"""

SCALED_FEATURES = f"""
SELECT listing_id, {_format_each(_STANDARD_SCORE + " AS {0}_z", _NUMERIC_COLUMNS)}
FROM (SELECT * REPLACE ({_format_each("coalesce({0}, 0) AS {0}", _NUMERIC_COLUMNS)}) FROM listings)
"""

_TARGET_ENCODED_COLUMNS = ("latitude", "img_date_week", "upper_percent")
_OUT_OF_FOLD_MEAN = """
coalesce(
    (SELECT avg(target) FROM buckets pool
     WHERE pool.fold <> coalesce(own.fold, -1) AND pool.{0} = own.{0}),
    (SELECT round(avg(target)) FROM buckets pool WHERE pool.fold <> coalesce(own.fold, -1))
) AS {0}_mean"""

TARGET_MEANS = f"""
WITH buckets AS MATERIALIZED (
    SELECT listing_id, {_LABEL} AS target,
           if({_IS_TRAIN}, (row_number() OVER dealing - 1) % 5, NULL)::INT AS fold,
           {_format_each("round(coalesce(" + _STANDARD_SCORE + ", {0}), 2) AS {0}", _TARGET_ENCODED_COLUMNS)}
    FROM (
        SELECT listing_id, interest_level, {_format_each("coalesce({0}, 0)::DOUBLE AS {0}", _TARGET_ENCODED_COLUMNS)}
        FROM listings JOIN ({IMAGE_FEATURES}) USING (listing_id)
        JOIN ({TEXT_FEATURES}) USING (listing_id)
    )
    WINDOW dealing AS (PARTITION BY interest_level ORDER BY md5(listing_id::VARCHAR))
)
SELECT listing_id, fold, {_format_each(_OUT_OF_FOLD_MEAN, _TARGET_ENCODED_COLUMNS)} FROM buckets own
"""

TAG_COUNTS = r"""
WITH terms AS (
    SELECT * FROM (
        SELECT listing_id, interest_level,
               unnest(regexp_extract_all(lower(replace(tag, ' ', '_')), '[\p{L}\p{N}_]{2,}')) term
        FROM (SELECT *, unnest(features) AS tag FROM listings)
    )
    WHERE term NOT IN ('all', 'an', 'and', 'at', 'by', 'for', 'in', 'no', 'of', 'on', 'or', 'the',
                       'to', 'top', 'up', 'with')
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index
    FROM (
        SELECT term FROM terms WHERE interest_level IS NOT NULL
        GROUP BY term ORDER BY count(*) DESC, term LIMIT 200
    )
)
SELECT listing_id, term, term_index, count(*)::INT AS occurrences
FROM terms JOIN vocabulary USING (term) GROUP BY ALL
"""

_FEATURES_BEFORE_ID = """
latitude, longitude_bin, bathrooms, bedrooms, address_distance, price, price_t, num_photos,
num_features, num_description_words"""
_FEATURES_AFTER_ID = """
time_stamp, img_days_passed, img_date_month, img_date_week, img_date_day, img_date_dayofweek,
img_date_hour, nophoto, img_date_month_third, upper_case, upper_percent, halfbr, exp_price,
price_t_bin, layout, distance, bedrooms_value, num_lines, num_email, elevator, distance_manhattan,
distance_brooklyn, distance_bronx, distance_queens, distance_staten"""

FEATURE_TABLE = f"""
SELECT listing_id, {_LABEL} AS label, {_FEATURES_BEFORE_ID}, {_FEATURES_AFTER_ID}
FROM listings JOIN ({TEXT_FEATURES}) USING (listing_id) JOIN ({PRICE_FEATURES}) USING (listing_id)
JOIN ({IMAGE_FEATURES}) USING (listing_id) JOIN ({QUANTILE_BINS}) USING (listing_id)
JOIN ({EXPECTED_PRICE}) USING (listing_id) JOIN ({DISTANCES}) USING (listing_id)
"""

FEATURE_VECTORS = f"""
WITH tags AS MATERIALIZED ({TAG_COUNTS}),
dense AS MATERIALIZED (
    SELECT listing_id, label,
           [{_FEATURES_BEFORE_ID}, listing_id, {_FEATURES_AFTER_ID}, {_format_each("{0}_code", _CATEGORICAL_COLUMNS)},
            {_format_each("manager_{0}", _CLASSES)}] AS numbers
    FROM ({FEATURE_TABLE}) JOIN ({LABEL_CODES}) USING (listing_id)
    JOIN ({MANAGER_SHARES}) USING (listing_id)
),
cells AS (
    SELECT listing_id, unnest(range(43))::INT AS place, unnest(numbers) AS entry FROM dense
    UNION ALL SELECT listing_id, 43 + term_index, occurrences FROM tags
)
SELECT listing_id, label, (43 + (SELECT count(DISTINCT term) FROM tags))::INT AS vector_size,
       list(place ORDER BY place) AS positions, list(entry ORDER BY place) AS entries
FROM dense JOIN cells USING (listing_id) WHERE entry <> 0 GROUP BY listing_id, label
"""

UNROUNDED_MATRICES = f"""
SELECT if({_IS_TRAIN}, 'train', 'test') AS source, coalesce({_LABEL}, listing_id) AS first_field,
       {_format_each("coalesce({0}, 0)::DOUBLE AS {0}", _NUMERIC_COLUMNS)}
FROM listings
"""

MANAGER_PRICE_STATS = """
SELECT manager_id, count(*) AS manager_id_size_by_price, count(price) AS manager_id_count_by_price,
       coalesce(sum(price), 0) AS manager_id_sum_by_price, avg(price) AS manager_id_mean_by_price,
       min(price) AS manager_id_min_by_price, max(price) AS manager_id_max_by_price,
       median(price) AS manager_id_median_by_price, stddev_samp(price) AS manager_id_std_by_price
FROM listings WHERE manager_id IS NOT NULL GROUP BY manager_id
"""

MANAGER_CLASS_COUNTS = f"""
SELECT manager_id, count(*) AS n_labelled,
       {_format_each("count(*) FILTER (interest_level = '{0}') AS n_{0}", _CLASSES)}
FROM listings WHERE manager_id IS NOT NULL AND {_IS_TRAIN} GROUP BY manager_id
"""

SCORE_AUDIT = """
SELECT *, n_rows = n_ids AND missing_ids = 0 AND null_cells = 0 AS aligned
FROM (
    SELECT model, count(*) AS n_rows, count(DISTINCT listing_id) AS n_ids,
           (SELECT count(DISTINCT listing_id) FROM listing_scores) - n_ids AS missing_ids,
           3 * n_rows - count(low) - count(medium) - count(high) AS null_cells
    FROM listing_scores GROUP BY model
)
"""

_VALID_SCORES = """
FROM (SELECT DISTINCT * FROM listing_scores) JOIN listings USING (listing_id)
WHERE low + medium + high > 0"""

PRIOR_CORRECTION = _prior_correction_sql(
    f"SELECT model, listing_id, if({_IS_TRAIN}, 'train', 'test') AS source, low, medium, high"
    f" {_VALID_SCORES}"
)

_MEAN_SCORES = f"""
SELECT * FROM (
    SELECT 'mean' AS model, 'test' AS source, listing_id, {_format_each("avg({0}) AS {0}", _CLASSES)}
    FROM (SELECT DISTINCT * FROM listing_scores) GROUP BY listing_id
) WHERE low + medium + high > 0"""

CORRECTED_ENSEMBLE = (
    f"SELECT listing_id, low, medium, high FROM ({_prior_correction_sql(_MEAN_SCORES)})"
)

SHARE_RATIOS = """
SELECT model, interest_level, count(score) AS n_scores, avg(score) AS mean_score, target_share,
       target_share / nullif(mean_score, 0) AS ratio
FROM (
    SELECT model, unnest(['low', 'medium', 'high']) AS interest_level,
           unnest([low, medium, high]) AS score,
           unnest([0.69195995, 0.23108864, 0.07695141])::DOUBLE AS target_share
    FROM (SELECT DISTINCT * FROM listing_scores)
)
GROUP BY model, interest_level, target_share
"""

CLASS_SUBSET_BLEND = """
SELECT listing_id, avg(low) FILTER (model <> 'month') AS low,
       avg(medium) FILTER (model <> 'month') AS medium,
       avg(high) FILTER (model <> 'original') AS high
FROM (SELECT DISTINCT * FROM listing_scores)
WHERE model IN ('puregrid', 'gridprice', 'original', 'month') GROUP BY listing_id
"""

LOG_LOSS_BY_FOLD = f"""
SELECT *, avg(log_loss) OVER (PARTITION BY model) AS mean_log_loss
FROM (
    SELECT model, {_FOLD} AS fold, count(*) AS n_listings,
           avg(-ln(greatest([high, medium, low][{_LABEL} + 1] / (low + medium + high), 1e-15)))
               AS log_loss
    {_VALID_SCORES} AND {_IS_TRAIN} GROUP BY ALL
)
"""

HIGH_INTEREST_AGREEMENT = MODEL_AGREEMENT.format(
    table="listing_scores", key="listing_id", column="high"
)

LEAST_CORRELATED_BLEND = """
WITH scores AS (
    SELECT DISTINCT listing_id, model, unnest(['low', 'medium', 'high']) AS interest_level,
           unnest([low, medium, high]) AS score
    FROM listing_scores
), pairs AS (
    SELECT interest_level, a.model AS one, b.model AS other, corr(a.score, b.score) AS r
    FROM scores a JOIN scores b USING (listing_id, interest_level)
    WHERE a.model < b.model AND a.score IS NOT NULL AND b.score IS NOT NULL
    GROUP BY ALL
    HAVING min(a.score) < max(a.score) AND min(b.score) < max(b.score)
), triples AS (
    SELECT ab.interest_level, [ab.one, ab.other, bc.other] AS members,
           (ab.r + bc.r + ac.r) / 3 AS agreement
    FROM pairs ab
    JOIN pairs bc ON (bc.interest_level, bc.one) = (ab.interest_level, ab.other)
    JOIN pairs ac ON (ac.interest_level, ac.one, ac.other) = (ab.interest_level, ab.one, bc.other)
    QUALIFY agreement <= min(agreement) OVER (PARTITION BY ab.interest_level) + 1e-9
), chosen AS (
    SELECT interest_level, coalesce(min(members), everyone) AS members,
           arg_min(agreement, members) AS agreement
    FROM (SELECT interest_level, list_sort(list(DISTINCT model)) everyone FROM scores GROUP BY ALL)
    LEFT JOIN triples USING (interest_level)
    GROUP BY interest_level, everyone
)
SELECT listing_id, interest_level, members, agreement,
       count(score) FILTER (model IN members) AS n_scores,
       avg(score) FILTER (model IN members) AS score
FROM scores JOIN chosen USING (interest_level)
GROUP BY ALL
"""
