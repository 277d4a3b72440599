"""DuckDB expressions and subqueries shared by several of the ``_SQL`` constants.

They favour readability over performance and share no code with the Spark implementation.
"""

from __future__ import annotations

FIELDS = "name, nametype, recclass, mass, fall, year, id, lat, lon, location"
HAS_POINT = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
HAS_CLASS = "recclass <> ''"
HAS_MASS = "isfinite(mass) AND mass > 0"
IN_YEARS = "year BETWEEN 1700 AND 2050"
HOME_REGION = (
    "(1 + (lon >= -90)::INT + (lon >= 0)::INT + (lon >= 90)::INT + 4 * (lat < 0)::INT)"
)


def parse_decimal(expr: str, padding: str = " *") -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = rf"{padding}[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?{padding}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str, sql_type: str) -> str:
    """Return SQL that parses a string as an integer of ``sql_type``, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[-+]?\d+') THEN TRY_CAST({expr} AS {sql_type}) END"


def make_point(lat: str, lon: str, condition: str = "true") -> str:
    """Return SQL for a ``{lat, lon}`` struct, which is null unless both are in range and ``condition`` holds."""
    in_range = f"abs({lat}) <= 90 AND abs({lon}) <= 180"
    return f"CASE WHEN {condition} AND {in_range} THEN struct_pack(lat := {lat}, lon := {lon}) END"


def parse_point(expr: str) -> str:
    """Return SQL that parses a ``lat,lon`` string as a point, or null if invalid."""
    lat, lon = (parse_decimal(f"split_part({expr}, ',', {index})") for index in (1, 2))
    return make_point(lat, lon, f"len(string_split({expr}, ',')) = 2")


def great_circle_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between two rows or structs with ``lat`` and ``lon``."""
    return f"""(2 * 6371.0088 * asin(least(1, sqrt(greatest(0,
        pow(sin(radians({left}.lat - {right}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * pow(sin(radians({left}.lon - {right}.lon) / 2), 2)
    )))))"""


POINTS = f"(SELECT * FROM specimens WHERE {HAS_POINT})"

PARSED_LINES = f"""(
    SELECT *, CASE WHEN coalesce(location, '') = '' THEN 'fields' WHEN mass IS NULL THEN 'mass'
                   WHEN year IS NULL THEN 'year' WHEN id IS NULL THEN 'id'
                   WHEN lat IS NULL THEN 'lat' WHEN lon IS NULL THEN 'lon' END AS reason
    FROM (
        SELECT * EXCLUDE (f), f[1] AS name, f[2] AS nametype, f[3] AS recclass, {parse_decimal("f[4]")} AS mass,
               f[5] AS fall,
               CASE WHEN regexp_full_match(f[6][7:10], '[0-9]{{4}}') THEN TRY_CAST(f[6][7:10] AS INT) END AS year,
               {parse_integer("f[7]", "BIGINT")} AS id, {parse_decimal("f[8]")} AS lat, {parse_decimal("f[9]")} AS lon,
               f[10] AS location
        FROM (SELECT *, string_split(line, ';') AS f FROM specimen_lines)
    )
)"""

VALID_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE reason IS NULL)"

DICTIONARY = f"""(
    SELECT line_id, split_part(line, ',', 1) AS recclass,
           {parse_integer("trim(split_part(line, ',', 2), ' ')", "INT")} AS class_id
    FROM class_lines WHERE class_id IS NOT NULL
)"""

WORLD_REGIONS = """(
    SELECT (i + 1)::INT AS region, -180 + 90 * (i % 4) AS west, -90 * (i // 4) AS south FROM range(8) AS t(i)
)"""
IN_WORLD_REGION = "lat BETWEEN south AND south + 90 AND lon BETWEEN west AND west + 90"

ENTRIES_IN_BOXES = f"""(
    SELECT * FROM {POINTS} JOIN region_boxes ON lat BETWEEN south AND north
    WHERE abs(south) <= 90 AND abs(north) <= 90 AND abs(west) <= 180 AND abs(east) <= 180
      AND CASE WHEN west <= east THEN lon BETWEEN west AND east ELSE lon >= west OR lon <= east END
)"""

VALID_REQUEST = "coalesce(abs(center.lat) <= 90 AND abs(center.lon) <= 180 AND isfinite(distance_km) AND distance_km >= 0, false)"

ENTRIES_IN_CIRCLES = f"""(
    SELECT request_id, entry_id, {great_circle_km("p", "center")} AS away
    FROM (SELECT * FROM radius_searches WHERE {VALID_REQUEST})
    JOIN {POINTS} AS p ON p.lat BETWEEN center.lat - distance_km / 100 AND center.lat + distance_km / 100
    WHERE away <= distance_km
)"""


def terms(*features: str) -> str:
    """Return SQL for the list of a row's non-null ``feature=value`` terms."""
    cell = f"CASE WHEN {HAS_POINT} THEN floor(lat / 10)::INT || ':' || floor(lon / 10)::INT END"
    term_exprs = ", ".join(
        f"'{name}=' || {cell if name == 'cell' else name}" for name in features
    )
    return f"list_filter([{term_exprs}], lambda term: term IS NOT NULL)"


def bayes_parameters(training_sql: str, smoothing: float = 1.0) -> str:
    """Return SQL that fits a naive Bayes model to a query of ``label, terms``.

    The result has ``label, term, log_prior, log_theta``, with an extra null-term row per label.
    """
    return f"""(
        WITH training AS ({training_sql}),
        met AS (SELECT *, count(*) AS n FROM (SELECT label, unnest(terms) AS term FROM training) GROUP BY ALL),
        vocabulary AS (SELECT DISTINCT term FROM met),
        sizes AS (SELECT label, count(*) AS examples, sum(len(terms)) AS occurrences FROM training GROUP BY ALL)
        SELECT label, term,
               ln((examples + {smoothing}) / (SELECT sum(examples + {smoothing}) FROM sizes)) AS log_prior,
               CASE WHEN term IS NULL THEN 0 ELSE ln((coalesce(n, 0) + {smoothing})
                    / (occurrences + {smoothing} * (SELECT count(*) FROM vocabulary))) END AS log_theta
        FROM (SELECT * FROM sizes, (FROM vocabulary UNION ALL SELECT NULL)) LEFT JOIN met USING (label, term)
    )"""


def bayes_predictions(
    training_sql: str, scoring_sql: str, smoothing: float = 1.0
) -> str:
    """Return SQL that adds the naive Bayes ``predicted`` label and ``probability`` to a query with ``terms``."""
    return f"""(
        WITH cases AS ({scoring_sql}),
        asked AS (SELECT terms, unnest(list_append(terms, NULL)) AS term FROM (SELECT DISTINCT terms FROM cases)),
        scores AS (
            SELECT terms, label, any_value(log_prior) + sum(log_theta) AS score
            FROM asked JOIN {bayes_parameters(training_sql, smoothing)} AS model
            ON asked.term IS NOT DISTINCT FROM model.term
            GROUP BY ALL
        ),
        answers AS (
            SELECT terms, min(label) FILTER (behind <= 1e-9) AS predicted,
                   arg_min(exp(-behind), label) FILTER (behind <= 1e-9) / sum(exp(-behind)) AS probability
            FROM (SELECT *, max(score) OVER (PARTITION BY terms) - score AS behind FROM scores) GROUP BY ALL
        )
        SELECT * FROM cases LEFT JOIN answers USING (terms)
    )"""
