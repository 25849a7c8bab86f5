"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""


def rounded(value: str, decimals: int) -> str:
    """Build an expression that rounds half to even at ``decimals`` places, scaling in double precision."""
    scaled = f"(({value})::DOUBLE * 1e{decimals})"
    nearest_integer = f"if(abs({scaled} - trunc({scaled})) = 0.5, 2 * round({scaled} / 2), round({scaled}))"
    return f"({nearest_integer} / 1e{decimals})"


def generous_tip_label(fare: str = "fare_amount") -> str:
    return f"if(tip_amount::DOUBLE / ({fare})::DOUBLE > 0.2e0, 1, 0)"


def is_finite_vector(vector: str) -> str:
    return f"(len({vector}) > 0 AND len([x FOR x IN {vector} IF isfinite(x)]) = len({vector}))"


def is_valid_vector(vector: str) -> str:
    is_nonzero = f"len([x FOR x IN {vector} IF x <> 0]) > 0"
    return f"coalesce(len({vector}) = 384 AND {is_finite_vector(vector)} AND {is_nonzero}, false)"


def norm(vector: str) -> str:
    return f"sqrt(list_sum([x::DOUBLE * x::DOUBLE FOR x IN {vector} IF isfinite(x)]))"


def trailing_window(
    seconds: int, partition_clause: str = "", until: str = "CURRENT ROW"
) -> str:
    """Build a range window specification over the preceding ``seconds``, ordered by pickup time."""
    return f"({partition_clause} ORDER BY epoch(pickup_datetime)::BIGINT RANGE BETWEEN {seconds} PRECEDING AND {until})"


def _to_hundredths(column: str) -> str:
    return f"coalesce({rounded(f'{column}::DOUBLE * 100', 0)}::HUGEINT::VARCHAR, '')"


MONTH = "(year(pickup_datetime) * 100 + month(pickup_datetime))::INT"
WEEKLY_HOUR = "hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week"
WEEKEND = "(isodow(pickup_datetime) >= 6)::INT"

_KEY_PARTS = (
    "epoch(pickup_datetime)::BIGINT",
    _to_hundredths("trip_distance"),
    _to_hundredths("fare_amount"),
)
_KEY_TEXT = f"concat_ws('|', {', '.join(_KEY_PARTS)})"
TRIP_KEY = f"('0x' || md5({_KEY_TEXT})[1:15])::BIGINT"

_FLOATS = (
    "trip_distance",
    "pickup_lon",
    "pickup_lat",
    "dropoff_lon",
    "dropoff_lat",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
_FLOAT_OVERFLOW = " OR ".join(
    f"NOT isfinite({name}) OR abs({name}) >= 3.4028235677973366e38" for name in _FLOATS
)

VALIDATION_STATUS = f"""CASE WHEN pickup_datetime IS NULL THEN 'no_pickup'
    WHEN year(pickup_datetime) NOT BETWEEN 1970 AND 2105 THEN 'pickup_out_of_range'
    WHEN passenger_count NOT BETWEEN 0 AND 255 THEN 'bad_passenger_count'
    WHEN {_FLOAT_OVERFLOW} THEN 'not_finite'
    ELSE 'valid' END"""

VALID_FEED = f"""(
    SELECT batch_no, date_trunc('second', pickup_datetime) AS pickup_datetime,
           date_trunc('second', dropoff_datetime) AS dropoff_datetime,
           TRY_CAST(passenger_count AS SMALLINT) AS passenger_count,
           {", ".join(f"TRY_CAST({name} AS FLOAT) AS {name}" for name in _FLOATS)},
           pickup_zone_id, dropoff_zone_id
    FROM trip_feed WHERE {VALIDATION_STATUS} = 'valid')"""

DISTINCT_ZONES = "(SELECT DISTINCT ON (zone_id) * FROM zones)"

# Log-odds contribution of one tree (a row of model_trees) for the feature vector x.
LEAF_VALUE = """leaf_values[1 + coalesce(list_sum([
    if(x[split_features[i + 1] + 1] > split_borders[i + 1], 1 << i, 0) FOR i IN range(len(split_features))
]), 0)::BIGINT]"""

FEATURE_LIST = f"""[hour(pickup_datetime), isodow(pickup_datetime), {WEEKEND},
    trip_distance, passenger_count, fare_amount]::FLOAT[]"""


def build_scoring_query(
    trip_filter: str, model_filter: str = "model_name = 'tip_classifier'"
) -> str:
    """Build a subquery that computes ``log_odds`` and ``probability`` for each matching trip and model."""
    return f"""(
    WITH chosen AS (SELECT *, {FEATURE_LIST} AS x FROM trips WHERE {trip_filter}),
    scores AS (
        SELECT x, model_name, list_reduce(list({LEAF_VALUE} ORDER BY tree_no), lambda a, b: a + b) AS log_odds
        FROM (SELECT DISTINCT x FROM chosen), model_trees WHERE {model_filter} GROUP BY ALL)
    SELECT *, 1 / (1 + exp(-log_odds)) AS probability FROM chosen JOIN scores USING (x))"""


def build_auc_query(relation: str, group_key: str) -> str:
    """Build a subquery for ROC AUC per ``group_key``, using mean ranks of ``score`` and the 0/1 label ``actual``."""
    return f"""(
    SELECT {group_key}, (sum(actual * mean_rank) - sum(actual) * (sum(actual) + 1) / 2)
                 / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_key}, score) - 1) / 2 AS mean_rank FROM {relation})
    GROUP BY {group_key})"""
