"""Reference SQL for the folder jobs, used to test them against an independent engine.

Each constant is one query over views named after the raw tables (companies,
shuttles, reviews, labels) and states what the job of the same purpose in
:mod:`farecast.plans.jobs` returns. The least-squares queries solve the normal
equations by Gauss-Jordan elimination, one step per feature, which is exact
when the features are linearly independent (as they are in the model input).
"""

from __future__ import annotations

from farecast import config

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in config.MISSING_TOKENS)


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _flag(c: str) -> str:
    return f"coalesce({c} = 't', false)"


SHUTTLES_MISSING_AS_NULL_SQL = f"""
SELECT id, {_nt('shuttle_location')} AS shuttle_location, {_nt('shuttle_type')} AS shuttle_type,
       {_nt('engine_type')} AS engine_type, {_nt('engine_vendor')} AS engine_vendor, engines,
       passenger_capacity, {_nt('cancellation_policy')} AS cancellation_policy, crew,
       {_nt('d_check_complete')} AS d_check_complete, {_nt('moon_clearance_complete')} AS moon_clearance_complete,
       {_nt('price')} AS price, company_id
FROM shuttles
"""

SHUTTLE_FLAGS_SQL = f"""
SELECT id, {_flag('d_check_complete')} AS d_check_complete,
       {_flag('moon_clearance_complete')} AS moon_clearance_complete
FROM shuttles
"""

_RATING = f"CAST(replace({_nt('company_rating')}, '%', '') AS DOUBLE) / 100"
_PRICE = f"CAST(replace(replace({_nt('price')}, '$', ''), ',', '') AS DOUBLE)"

COMPANY_RATINGS_SQL = f"SELECT id, {_RATING} AS company_rating FROM companies"

SHUTTLE_PRICES_SQL = f"SELECT id, {_PRICE} AS price FROM shuttles"

CLEANED_COMPANIES_SQL = f"""
SELECT id, {_RATING} AS company_rating, {_nt('company_location')} AS company_location,
       total_fleet_count, {_flag('iata_approved')} AS iata_approved
FROM companies
"""

CLEANED_SHUTTLES_SQL = f"""
SELECT id, {_nt('shuttle_location')} AS shuttle_location, {_nt('shuttle_type')} AS shuttle_type,
       {_nt('engine_type')} AS engine_type, {_nt('engine_vendor')} AS engine_vendor, engines,
       passenger_capacity, {_nt('cancellation_policy')} AS cancellation_policy, crew,
       {_flag('d_check_complete')} AS d_check_complete,
       {_flag('moon_clearance_complete')} AS moon_clearance_complete,
       {_PRICE} AS price, company_id
FROM shuttles
"""

CLEANED_REVIEWS_SQL = f"SELECT * REPLACE ({_nt('review_text')} AS review_text) FROM reviews"

COMPANIES_CSV_SQL = f"""
SELECT id, {_nt('company_rating')} AS company_rating, {_nt('company_location')} AS company_location,
       total_fleet_count, {_nt('iata_approved')} AS iata_approved
FROM companies
"""

_REVIEW_COLS = (
    "review_id, shuttle_id, review_scores_rating, review_scores_comfort, review_scores_amenities, "
    "review_scores_trip, review_scores_crew, review_scores_location, review_scores_price, "
    "number_of_reviews, reviews_per_month, submitted_at, review_text"
)
_SHUTTLE_COLS = (
    "shuttle_location, shuttle_type, engine_type, engine_vendor, engines, passenger_capacity, "
    "cancellation_policy, crew, d_check_complete, moon_clearance_complete, price, company_id"
)
_COMPANY_COLS = "id, company_rating, company_location, total_fleet_count, iata_approved"
_MI_COLS = [
    *[c.strip() for c in _SHUTTLE_COLS.split(",")],
    *[c.strip() for c in _REVIEW_COLS.split(",")],
    *[c.strip() for c in _COMPANY_COLS.split(",")],
]

_CLEAN_CTES = f"""
cs AS ({CLEANED_SHUTTLES_SQL}),
cc AS ({CLEANED_COMPANIES_SQL}),
cr AS ({CLEANED_REVIEWS_SQL})
"""

COMPLETE_REVIEWS_SQL = f"""
SELECT * FROM ({CLEANED_REVIEWS_SQL})
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _REVIEW_COLS.split(', '))}
"""

REVIEWS_WITH_SHUTTLES_SQL = f"""
WITH {_CLEAN_CTES}
SELECT cs.id, {', '.join('cs.' + c.strip() for c in _SHUTTLE_COLS.split(','))},
       {', '.join('cr.' + c.strip() for c in _REVIEW_COLS.split(','))}
FROM cs JOIN cr ON cs.id = cr.shuttle_id
"""

RATED_SHUTTLES_SQL = f"""
WITH {_CLEAN_CTES}
SELECT {', '.join('cs.' + c.strip() for c in _SHUTTLE_COLS.split(','))},
       {', '.join('cr.' + c.strip() for c in _REVIEW_COLS.split(','))}
FROM cs JOIN cr ON cs.id = cr.shuttle_id
"""

RATED_SHUTTLES_WITH_COMPANIES_SQL = f"""
WITH {_CLEAN_CTES},
rated AS (
  SELECT {', '.join('cs.' + c.strip() for c in _SHUTTLE_COLS.split(','))},
         {', '.join('cr.' + c.strip() for c in _REVIEW_COLS.split(','))}
  FROM cs JOIN cr ON cs.id = cr.shuttle_id)
SELECT rated.*, {', '.join('cc.' + c.strip() for c in _COMPANY_COLS.split(','))}
FROM rated JOIN cc ON rated.company_id = cc.id
"""

MODEL_INPUT_SQL = f"""
SELECT * FROM ({RATED_SHUTTLES_WITH_COMPANIES_SQL})
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _MI_COLS)}
"""

PREPARATION_ROW_COUNTS_SQL = f"""
SELECT 'companies' AS stage, count(*) AS n FROM companies
UNION ALL SELECT 'shuttles', count(*) FROM shuttles
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'rated_shuttles', count(*) FROM ({RATED_SHUTTLES_SQL})
UNION ALL SELECT 'joined', count(*) FROM ({RATED_SHUTTLES_WITH_COMPANIES_SQL})
UNION ALL SELECT 'model_input', count(*) FROM ({MODEL_INPUT_SQL})
"""

MODEL_FEATURES_SQL = f"SELECT {', '.join(config.FEATURES)}, price FROM ({MODEL_INPUT_SQL})"

_REQUIRED_VALUES = ", ".join(
    f"('{t}', '{c}')" for t, cols in config.REQUIRED_COLUMNS.items() for c in cols
)
INPUT_COLUMN_REPORT_SQL = f"""
WITH req(table_name, column_name) AS (VALUES {_REQUIRED_VALUES})
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = r.table_name AND c.column_name = r.column_name) AS present
FROM req r
"""

_SHUTTLE_MEAN_COLS = (
    "id", "engines", "passenger_capacity", "crew", "d_check_complete", "moon_clearance_complete", "price", "company_id",
)
SHUTTLE_TYPE_MEANS_SQL = f"""
SELECT shuttle_type, {', '.join(f'avg(CAST({c} AS DOUBLE)) AS {c}' for c in _SHUTTLE_MEAN_COLS)}
FROM ({CLEANED_SHUTTLES_SQL}) WHERE shuttle_type IS NOT NULL GROUP BY shuttle_type
"""

SHUTTLE_TYPE_CAPACITY_SQL = f"""
SELECT shuttle_type, avg(CAST(passenger_capacity AS DOUBLE)) AS passenger_capacity
FROM ({CLEANED_SHUTTLES_SQL}) WHERE shuttle_type IS NOT NULL GROUP BY shuttle_type
"""

ORDERED_CAPACITY_REPORT_SQL = f"""
SELECT shuttle_type, passenger_capacity, row_number() OVER (ORDER BY shuttle_type) AS position
FROM ({SHUTTLE_TYPE_CAPACITY_SQL})
"""

LABEL_CROSS_COUNTS_SQL = """
WITH kept AS (SELECT CAST(quality AS BIGINT) AS actual, CAST(toxic AS BIGINT) AS predicted
              FROM labels WHERE quality IS NOT NULL AND toxic IS NOT NULL),
     a AS (SELECT DISTINCT actual FROM kept),
     p AS (SELECT DISTINCT predicted FROM kept)
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM kept k WHERE k.actual = a.actual AND k.predicted = p.predicted) AS n
FROM a, p
"""

LABEL_CONFUSION_MATRIX_SQL = """
WITH kept AS (SELECT CAST(quality AS BIGINT) AS actual, CAST(toxic AS BIGINT) AS predicted
              FROM labels WHERE quality IS NOT NULL AND toxic IS NOT NULL)
SELECT actual, count(*) FILTER (WHERE predicted = 0) AS predicted_0,
       count(*) FILTER (WHERE predicted = 1) AS predicted_1
FROM kept GROUP BY actual
"""

_MI_NUMERIC = (
    "engines", "passenger_capacity", "crew", "d_check_complete", "moon_clearance_complete", "price",
    "company_id", "review_id", "shuttle_id", "review_scores_rating", "review_scores_comfort",
    "review_scores_amenities", "review_scores_trip", "review_scores_crew", "review_scores_location",
    "review_scores_price", "number_of_reviews", "reviews_per_month", "id", "company_rating",
    "total_fleet_count", "iata_approved",
)
MODEL_INPUT_TYPE_MEANS_SQL = f"""
SELECT shuttle_type, {', '.join(f'avg(CAST({c} AS DOUBLE)) AS {c}' for c in _MI_NUMERIC)}
FROM ({MODEL_INPUT_SQL}) GROUP BY shuttle_type
"""

MODEL_INPUT_SPLIT_SIZES_SQL = f"""
WITH c AS (SELECT count(*) AS n FROM ({MODEL_INPUT_SQL})),
     k AS (SELECT n, CAST(ceil(CAST(0.2 AS DOUBLE) * n) AS BIGINT) AS t FROM c)
SELECT 'train' AS split, n - t AS n FROM k UNION ALL SELECT 'test', t FROM k
"""


def least_squares_sql(source: str, features, label: str) -> str:
    """SQL returning (term, coefficient) of the least-squares fit with intercept over ``source``."""
    p = len(features)
    xs = [f"CAST({f} AS DOUBLE)" for f in features]
    y = f"CAST({label} AS DOUBLE)"
    cells = []
    for i in range(p):
        for j in range(p):
            cells.append(f"SELECT {i} AS i, {j} AS j, covar_pop({xs[i]}, {xs[j]}) AS v FROM src")
        cells.append(f"SELECT {i} AS i, {p} AS j, covar_pop({xs[i]}, {y}) AS v FROM src")
    ctes = [f"src AS ({source})", f"m0 AS ({' UNION ALL '.join(cells)})"]
    for k in range(p):
        prev = f"m{k}"
        ctes.append(
            f"m{k + 1} AS MATERIALIZED (SELECT m.i, m.j, CASE WHEN m.i = {k} THEN m.v / piv.v "
            f"ELSE m.v - f.v * pr.v / piv.v END AS v FROM {prev} m "
            f"JOIN {prev} piv ON piv.i = {k} AND piv.j = {k} "
            f"JOIN {prev} f ON f.i = m.i AND f.j = {k} "
            f"JOIN {prev} pr ON pr.i = {k} AND pr.j = m.j)"
        )
    means = ", ".join(f"avg({x}) AS mx{i}" for i, x in enumerate(xs))
    ctes.append(f"mu AS (SELECT {means}, avg({y}) AS my FROM src)")
    ctes.append(f"beta AS (SELECT i, v FROM m{p} WHERE j = {p})")
    names = " ".join(f"WHEN {i} THEN '{f}'" for i, f in enumerate(features))
    mean_of = " ".join(f"WHEN {i} THEN mu.mx{i}" for i in range(p))
    return (
        f"WITH {', '.join(ctes)} "
        f"SELECT 'intercept' AS term, (SELECT my FROM mu) - (SELECT sum(beta.v * CASE beta.i {mean_of} END) FROM beta, mu) AS coefficient "
        f"UNION ALL SELECT CASE i {names} END AS term, v AS coefficient FROM beta"
    )


PRICE_MODEL_COEFFICIENTS_SQL = least_squares_sql(MODEL_INPUT_SQL, config.FEATURES, config.LABEL)


def _prediction_sql(coefs: str, source: str, extra: str = "") -> str:
    terms = " + ".join(
        f"(SELECT coefficient FROM coef WHERE term = '{f}') * CAST(s.{f} AS DOUBLE)" for f in config.FEATURES
    )
    return (
        f"WITH coef AS ({coefs}) SELECT s.review_id, s.price, "
        f"(SELECT coefficient FROM coef WHERE term = 'intercept') + {terms} AS prediction{extra} "
        f"FROM ({source}) s"
    )


PRICE_PREDICTIONS_SQL = _prediction_sql(PRICE_MODEL_COEFFICIENTS_SQL, MODEL_INPUT_SQL)

_METRICS = """count(*) AS n,
  CASE WHEN count(*) < 2 THEN CAST('NaN' AS DOUBLE)
       WHEN var_pop(price) > 0 THEN 1 - sum((price - prediction) ^ 2) / (var_pop(price) * count(*))
       WHEN sum((price - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2_score,
  avg(abs(price - prediction)) AS mae, max(abs(price - prediction)) AS max_error"""

PRICE_MODEL_METRICS_SQL = f"SELECT {_METRICS} FROM ({PRICE_PREDICTIONS_SQL})"
PRICE_MODEL_R2_SQL = f"SELECT r2_score FROM ({PRICE_MODEL_METRICS_SQL})"
PRICE_MODEL_MAE_SQL = f"SELECT mae FROM ({PRICE_MODEL_METRICS_SQL})"
PRICE_MODEL_MAX_ERROR_SQL = f"SELECT max_error FROM ({PRICE_MODEL_METRICS_SQL})"
PRICE_MODEL_METRICS_BY_TYPE_SQL = (
    f"SELECT shuttle_type, {_METRICS} FROM "
    f"({_prediction_sql(PRICE_MODEL_COEFFICIENTS_SQL, MODEL_INPUT_SQL, ', s.shuttle_type')}) GROUP BY shuttle_type"
)

PRICE_RESIDUALS_BY_COMPANY_SQL = (
    f"SELECT company_id, count(*) AS n, avg(price - prediction) AS mean_residual, "
    f"avg(abs(price - prediction)) AS mae, max(abs(price - prediction)) AS max_error FROM "
    f"({_prediction_sql(PRICE_MODEL_COEFFICIENTS_SQL, MODEL_INPUT_SQL, ', s.company_id')}) GROUP BY company_id"
)

MODEL_INPUT_DRIFT_SQL = f"""
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(*) AS n, avg(price) AS price,
       {', '.join(f'avg(CAST({f} AS DOUBLE)) AS {f}' for f in config.FEATURES)}
FROM ({MODEL_INPUT_SQL}) GROUP BY 1
"""

UNLISTED_REFERENCES_SQL = """
SELECT 'companies' AS table_name, s.company_id AS id, count(DISTINCT s.id) AS n_shuttles, count(r.review_id) AS n_reviews
FROM shuttles s LEFT JOIN reviews r ON r.shuttle_id = s.id
WHERE s.company_id IS NOT NULL AND s.company_id NOT IN (SELECT id FROM companies)
GROUP BY s.company_id
UNION ALL
SELECT 'shuttles', shuttle_id, 0, count(*)
FROM reviews WHERE shuttle_id IS NOT NULL AND shuttle_id NOT IN (SELECT id FROM shuttles)
GROUP BY shuttle_id
"""
