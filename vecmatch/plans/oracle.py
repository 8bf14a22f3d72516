"""DuckDB SQL stating the result of the queries whose semantics plain SQL can express.

Each constant reads the input tables registered as views under their own names
(``invoice_lines``, ``taxi_trips``, ...). They serve as independent checks of the Spark jobs.
"""

INVOICE_NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM invoice_lines)
SELECT column_name, CAST((SELECT count(*) FROM t) AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls
FROM (
  SELECT 'InvoiceNo' AS column_name, count(*) FILTER (WHERE InvoiceNo IS NULL) AS nulls FROM t UNION ALL
  SELECT 'StockCode', count(*) FILTER (WHERE StockCode IS NULL) FROM t UNION ALL
  SELECT 'Description', count(*) FILTER (WHERE Description IS NULL) FROM t UNION ALL
  SELECT 'Quantity', count(*) FILTER (WHERE Quantity IS NULL) FROM t UNION ALL
  SELECT 'InvoiceDate', count(*) FILTER (WHERE InvoiceDate IS NULL) FROM t UNION ALL
  SELECT 'UnitPrice', count(*) FILTER (WHERE UnitPrice IS NULL) FROM t UNION ALL
  SELECT 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL) FROM t UNION ALL
  SELECT 'Country', count(*) FILTER (WHERE Country IS NULL) FROM t UNION ALL
  SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL) FROM t UNION ALL
  SELECT 'line_no', count(*) FILTER (WHERE line_no IS NULL) FROM t
)
"""

STOPWORD_SET_SQL = """
SELECT DISTINCT coalesce(stopword, '') AS stopword FROM stopword_lines
UNION
SELECT ' ' AS stopword
"""

VALID_TRIPS_SQL = """
SELECT * FROM taxi_trips
WHERE trip_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL AND received_at IS NOT NULL
  AND fare_amount > 0 AND fare_amount < 1000 AND trip_distance > 0 AND trip_distance < 400
"""

FARE_WEIGHTED_MSE_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM fare_scores
  WHERE prediction IS NOT NULL AND NOT isnan(prediction) AND target IS NOT NULL AND NOT isnan(target)
)
SELECT model_version,
       CASE WHEN count(*) FILTER (WHERE prediction = 0) = 0 AND sum(1.0 / prediction) <> 0
            THEN sum((1.0 / prediction) * (prediction - target) * (prediction - target)) / sum(1.0 / prediction)
       END AS value,
       CAST(count(*) AS BIGINT) AS n_rows
FROM rows GROUP BY model_version
"""

PICKUP_WINDOW_FEATURES_SQL = """
WITH base AS (
  SELECT pickup_zip AS zip, fare_amount,
         epoch_us(tpep_pickup_datetime) AS us
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
),
ends AS (
  SELECT zip, fare_amount,
         (us - (us % 900000000) + 900000000 * (k + 1)) AS end_us
  FROM base, range(0, 4) r(k)
)
SELECT zip, make_timestamptz(end_us) AS tpep_pickup_datetime,
       strftime(make_timestamptz(end_us) AT TIME ZONE 'UTC', '%Y-%m') AS yyyy_mm,
       CAST(avg(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END) AS FLOAT) AS mean_fare_window_1h_pickup_zip,
       CAST(count(*) AS INTEGER) AS count_trips_window_1h_pickup_zip
FROM ends GROUP BY zip, end_us
"""

PRODUCT_HOLDOUT_SPLIT_SQL = """
SELECT StockCode,
       CASE WHEN CAST(('0x' || substr(md5('holdout:' || StockCode), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2
            THEN 'validation' ELSE 'train' END AS split
FROM (SELECT DISTINCT StockCode FROM invoice_lines WHERE StockCode IS NOT NULL)
"""

JUDGED_PAIR_COSINE_SQL = """
WITH cur AS (
  SELECT StockCode, vector FROM product_vectors
  WHERE model_version = 4 AND vector IS NOT NULL AND len(vector) = 32
)
SELECT j.judgment_id, j.StockCode, j.other_code,
       CASE WHEN a.vector IS NULL OR b.vector IS NULL THEN NULL
            WHEN list_dot_product(a.vector, a.vector) = 0 OR list_dot_product(b.vector, b.vector) = 0 THEN 0.0
            ELSE round(list_dot_product(a.vector, b.vector)
                       / (sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector))), 6)
       END AS score
FROM match_judgments j
LEFT JOIN cur a ON a.StockCode = j.StockCode
LEFT JOIN cur b ON b.StockCode = j.other_code
"""


# Unicode whitespace class and the cleaning chain, as DuckDB (RE2) regular expressions.
_WS = r"\s\x0B\x1C-\x1F\x85\p{Z}"


def _clean_sql(src: str, nospace: bool = False) -> str:
    """SQL expression cleaning the text column ``src`` (newlines, tags, URLs, symbols, whitespace)."""
    t = f"regexp_replace({src}, '\\n', '', 'g')"
    t = f"regexp_replace({t}, '<[^>]*>|&quot|&nbsp', '', 'g')"
    t = ("regexp_replace(" + t + r", '(?:https?://)?[a-zA-Z0-9./?:@_=#\-]+\.[a-zA-Z]{2,6}[a-zA-Z0-9./?:@_=#&\-]*', '', 'g')")
    t = "regexp_replace(" + t + r", '[^\x{4E00}-\x{9FFF}a-zA-Z\p{Nd}" + _WS + r"+().?^]', ' ', 'g')"
    if nospace:
        t = f"regexp_replace({t}, '[{_WS}]+', '', 'g')"
    else:
        t = f"regexp_replace({t}, '[{_WS}]{{2,}}', ' ', 'g')"
        t = f"regexp_replace({t}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    return f"lower({t})"


DESCRIPTION_CLEAN_SQL = f"""
SELECT Description, {_clean_sql('Description')} AS cleaned
FROM (SELECT DISTINCT Description FROM invoice_lines WHERE Description IS NOT NULL)
"""

DESCRIPTION_CLEAN_NOSPACE_SQL = f"""
SELECT Description, {_clean_sql('Description', nospace=True)} AS cleaned
FROM (SELECT DISTINCT Description FROM invoice_lines WHERE Description IS NOT NULL)
"""

# Product features as a CTE: last complete line per code, cleaned, split, stop words removed.
_FEATURES_CTE = f"""
stop AS (SELECT list(DISTINCT w) AS words FROM (
  SELECT coalesce(stopword, '') AS w FROM stopword_lines UNION ALL SELECT ' ')),
last_line AS (
  SELECT StockCode, Description FROM invoice_lines
  WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL AND Quantity IS NOT NULL
    AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY source_file DESC, line_no DESC) = 1),
features AS (
  SELECT StockCode, Description,
         list_filter(string_split({_clean_sql('Description')}, ' '), lambda x: NOT list_contains(words, x)) AS tokens
  FROM last_line, stop),
terms AS (
  SELECT StockCode, unnest(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[\\p{{L}}\\p{{N}}_]+')) AS term
  FROM features),
counts AS (SELECT StockCode, term, count(*) AS cnt FROM terms GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
raw AS (
  SELECT c.StockCode, c.term,
         c.cnt * (ln((1.0 + (SELECT count(*) FROM features)) / (1.0 + d.df)) + 1.0) AS raw
  FROM counts c JOIN dfs d USING (term)),
tfidf AS (SELECT StockCode, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY StockCode)) AS weight FROM raw)
"""

DESCRIPTION_TERM_COUNTS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT StockCode, term, CAST(cnt AS BIGINT) AS count FROM counts
"""

DESCRIPTION_TFIDF_SQL = f"""
WITH {_FEATURES_CTE}
SELECT StockCode, term, weight FROM tfidf
"""

DESCRIPTION_VOCABULARY_SQL = f"""
WITH {_FEATURES_CTE},
toks AS (SELECT StockCode, unnest(tokens) AS token FROM features)
SELECT token, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT StockCode) AS BIGINT) AS n_products
FROM toks GROUP BY token HAVING count(*) >= 5
"""

SIMILAR_PRODUCTS_TFIDF_TOP5_SQL = f"""
WITH {_FEATURES_CTE},
pairs AS (
  SELECT a.StockCode AS stock_code, b.StockCode AS match_code, round(sum(a.weight * b.weight), 6) AS score
  FROM tfidf a JOIN tfidf b ON a.term = b.term AND a.StockCode <> b.StockCode
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY score DESC, match_code) AS rank
  FROM pairs WHERE score > 0)
SELECT r.stock_code, CAST(r.rank AS INTEGER) AS rank, r.match_code, f.Description AS match_description, r.score
FROM ranked r JOIN features f ON f.StockCode = r.match_code
WHERE r.rank <= 5
"""

TRIP_TIME_FEATURES_SQL = """
SELECT trip_id, trip_distance, fare_amount, pickup_zip, dropoff_zip, received_at,
       CAST(isodow(tpep_pickup_datetime AT TIME ZONE 'UTC') - 1 AS INTEGER) AS pickup_dow,
       CAST(hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pickup_hour,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS trip_duration
FROM taxi_trips
"""

DROPOFF_WINDOW_FEATURES_SQL = """
WITH base AS (
  SELECT dropoff_zip AS zip, epoch_us(tpep_pickup_datetime) AS us
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL),
w AS (SELECT zip, us - (us % 1800000000) + 1800000000 AS end_us FROM base)
SELECT zip, make_timestamptz(end_us) AS tpep_pickup_datetime,
       strftime(make_timestamptz(end_us) AT TIME ZONE 'UTC', '%Y-%m') AS yyyy_mm,
       CAST(count(*) AS INTEGER) AS count_trips_window_30m_dropoff_zip,
       CAST(isodow(make_timestamptz(end_us) AT TIME ZONE 'America/New_York') >= 6 AS INTEGER) AS dropoff_is_weekend
FROM w GROUP BY zip, end_us
"""

FARE_REGRESSION_METRICS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM fare_scores
  WHERE prediction IS NOT NULL AND NOT isnan(prediction) AND target IS NOT NULL AND NOT isnan(target)),
m AS (
  SELECT model_version,
    CAST(count(*) AS DOUBLE) AS example_count,
    sum(target) AS sum_on_target,
    avg(target) AS mean_on_target,
    avg(abs(prediction - target)) AS mean_absolute_error,
    avg((prediction - target) * (prediction - target)) AS mean_squared_error,
    sqrt(avg((prediction - target) * (prediction - target))) AS root_mean_squared_error,
    CASE WHEN var_pop(target) <> 0
         THEN 1 - sum((prediction - target) * (prediction - target)) / (var_pop(target) * count(*)) END AS r2_score,
    max(abs(prediction - target)) AS max_error,
    avg(CASE WHEN target <> 0 THEN abs(prediction - target) / abs(target) END) AS mean_absolute_percentage_error,
    CASE WHEN count(*) FILTER (WHERE prediction = 0) = 0 AND sum(1.0 / prediction) <> 0
         THEN sum((1.0 / prediction) * (prediction - target) * (prediction - target)) / sum(1.0 / prediction)
    END AS weighted_mean_squared_error
  FROM r GROUP BY model_version)
SELECT model_version,
       unnest(['example_count', 'sum_on_target', 'mean_on_target', 'mean_absolute_error', 'mean_squared_error',
               'root_mean_squared_error', 'r2_score', 'max_error', 'mean_absolute_percentage_error',
               'weighted_mean_squared_error']) AS metric,
       unnest([example_count, sum_on_target, mean_on_target, mean_absolute_error, mean_squared_error,
               root_mean_squared_error, r2_score, max_error, mean_absolute_percentage_error,
               weighted_mean_squared_error]) AS value
FROM m
"""

JUDGED_PAIR_EUCLIDEAN_SQL = """
WITH cur AS (
  SELECT StockCode, vector FROM product_vectors
  WHERE model_version = 4 AND vector IS NOT NULL AND len(vector) = 32)
SELECT j.judgment_id, j.StockCode, j.other_code,
       CASE WHEN a.vector IS NULL OR b.vector IS NULL THEN NULL
            WHEN j.StockCode = j.other_code THEN 0.0
            ELSE round(list_distance(a.vector, b.vector), 6) END AS distance
FROM match_judgments j
LEFT JOIN cur a ON a.StockCode = j.StockCode
LEFT JOIN cur b ON b.StockCode = j.other_code
"""

PRODUCT_COSINE_ALL_PAIRS_SQL = """
WITH cur0 AS MATERIALIZED (
  SELECT StockCode, vector FROM product_vectors
  WHERE model_version = 4 AND vector IS NOT NULL AND len(vector) = 32),
cur AS (SELECT StockCode, vector, sqrt(list_dot_product(vector, vector)) AS n FROM cur0)
SELECT a.StockCode AS left_code, b.StockCode AS right_code,
       CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE round(list_dot_product(a.vector, b.vector) / (a.n * b.n), 6) END AS score
FROM cur a, cur b
"""

ITEM_RECOMMEND_ALL_SQL = """
WITH cur0 AS MATERIALIZED (
  SELECT StockCode, vector FROM product_vectors
  WHERE model_version = 4 AND vector IS NOT NULL AND len(vector) = 32),
cur AS (SELECT StockCode, vector, sqrt(list_dot_product(vector, vector)) AS n FROM cur0),
q AS (SELECT * FROM cur ORDER BY StockCode LIMIT 1),
s AS (
  SELECT c.StockCode,
         CASE WHEN q.n = 0 OR c.n = 0 THEN 0.0 ELSE round(list_dot_product(q.vector, c.vector) / (q.n * c.n), 6) END AS score
  FROM cur c, q)
SELECT CAST(row_number() OVER (ORDER BY score DESC, StockCode) AS INTEGER) AS rank, StockCode, score FROM s
"""


# Pickup window features (all rows) as a CTE, reused by the as-of and job statements.
_PICKUP_CTE = """
pw_base AS (SELECT pickup_zip AS zip, fare_amount, epoch_us(tpep_pickup_datetime) AS us
            FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL),
pw_ends AS (SELECT zip, fare_amount, (us - (us % 900000000) + 900000000 * (k + 1)) AS end_us
            FROM pw_base, range(0, 4) r(k)),
pickup AS (
  SELECT zip, make_timestamptz(end_us) AS window_end,
         strftime(make_timestamptz(end_us) AT TIME ZONE 'UTC', '%Y-%m') AS yyyy_mm,
         CAST(avg(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END) AS FLOAT) AS mean_fare_window_1h_pickup_zip,
         CAST(count(*) AS INTEGER) AS count_trips_window_1h_pickup_zip
  FROM pw_ends GROUP BY zip, end_us)
"""

TRIP_PICKUP_FEATURE_ASOF_SQL = f"""
WITH {_PICKUP_CTE}
SELECT t.trip_id, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.trip_distance, t.fare_amount,
       t.pickup_zip, t.dropoff_zip, t.received_at, p.window_end AS feature_ts,
       p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip
FROM taxi_trips t ASOF LEFT JOIN pickup p
  ON t.pickup_zip = p.zip AND t.tpep_pickup_datetime >= p.window_end
"""

PICKUP_FEATURE_JOB_SQL = f"""
WITH {_PICKUP_CTE}
SELECT zip, window_end AS tpep_pickup_datetime, yyyy_mm, mean_fare_window_1h_pickup_zip,
       count_trips_window_1h_pickup_zip
FROM pickup WHERE zip IS NOT NULL
"""

DROPOFF_FEATURE_JOB_SQL = DROPOFF_WINDOW_FEATURES_SQL.replace("FROM w GROUP BY zip, end_us",
                                                              "FROM w WHERE zip IS NOT NULL GROUP BY zip, end_us")

TRIP_FEATURE_TRAINING_SET_SQL = f"""
WITH {_PICKUP_CTE},
valid AS ({VALID_TRIPS_SQL}),
keyed AS (
  SELECT trip_id, trip_distance, pickup_zip, dropoff_zip, fare_amount,
         make_timestamptz(CASE WHEN epoch_us(tpep_pickup_datetime) % 900000000 = 0 THEN epoch_us(tpep_pickup_datetime)
              ELSE epoch_us(tpep_pickup_datetime) - epoch_us(tpep_pickup_datetime) % 900000000 + 900000000 END) AS pickup_key,
         make_timestamptz(CASE WHEN epoch_us(tpep_dropoff_datetime) % 1800000000 = 0 THEN epoch_us(tpep_dropoff_datetime)
              ELSE epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_dropoff_datetime) % 1800000000 + 1800000000 END) AS dropoff_key
  FROM valid),
dw AS (SELECT dropoff_zip AS zip, epoch_us(tpep_dropoff_datetime) AS us FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL),
dropoff AS (
  SELECT zip, make_timestamptz(us - (us % 1800000000) + 1800000000) AS window_end,
         CAST(count(*) AS INTEGER) AS count_trips_window_30m_dropoff_zip,
         CAST(isodow(make_timestamptz(us - (us % 1800000000) + 1800000000) AT TIME ZONE 'America/New_York') >= 6 AS INTEGER)
           AS dropoff_is_weekend
  FROM dw GROUP BY zip, us - (us % 1800000000) + 1800000000)
SELECT k.trip_id, k.trip_distance, k.pickup_zip, k.dropoff_zip, k.pickup_key, k.dropoff_key,
       p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip,
       d.count_trips_window_30m_dropoff_zip, d.dropoff_is_weekend, k.fare_amount
FROM keyed k
LEFT JOIN pickup p ON p.zip = k.pickup_zip AND p.window_end = k.pickup_key
LEFT JOIN dropoff d ON d.zip = k.dropoff_zip AND d.window_end = k.dropoff_key
"""

_CURRENT_VECTORS_CTE = """
cur0 AS MATERIALIZED (
  SELECT StockCode, vector FROM product_vectors
  WHERE model_version = 4 AND vector IS NOT NULL AND len(vector) = 32),
cur AS (SELECT StockCode, vector, sqrt(list_dot_product(vector, vector)) AS n FROM cur0)
"""

PRODUCT_EUCLIDEAN_ALL_PAIRS_SQL = f"""
WITH {_CURRENT_VECTORS_CTE}
SELECT a.StockCode AS left_code, b.StockCode AS right_code, round(list_distance(a.vector, b.vector), 6) AS distance
FROM cur a, cur b
"""

_INDEX_QUERY_CTE = f"""
{_CURRENT_VECTORS_CTE},
q AS (SELECT * FROM cur WHERE StockCode IN (SELECT StockCode FROM match_judgments))
"""

PRODUCT_INDEX_SEARCH_SQL = f"""
WITH {_INDEX_QUERY_CTE},
s AS (
  SELECT q.StockCode AS query_code, c.StockCode AS match_code,
         CASE WHEN q.n = 0 OR c.n = 0 THEN 0.0
              ELSE round(list_dot_product(q.vector, c.vector) / (q.n * c.n), 6) END AS score
  FROM q, cur c),
r AS (SELECT *, row_number() OVER (PARTITION BY query_code ORDER BY score DESC, match_code) AS rank FROM s WHERE score >= 0.8)
SELECT query_code, CAST(rank AS INTEGER) AS rank, match_code, score FROM r WHERE rank <= 3
"""

PRODUCT_INDEX_SEARCH_L2_SQL = f"""
WITH {_INDEX_QUERY_CTE},
s AS (
  SELECT q.StockCode AS query_code, c.StockCode AS match_code,
         round(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: (p[1] - p[2]) * (p[1] - p[2]))), 6) AS score
  FROM q, cur c),
r AS (SELECT *, row_number() OVER (PARTITION BY query_code ORDER BY score, match_code) AS rank FROM s WHERE score <= 0.8)
SELECT query_code, CAST(rank AS INTEGER) AS rank, match_code, score FROM r WHERE rank <= 3
"""

PRODUCT_VECTOR_RECOMMEND_SQL = f"""
WITH {_CURRENT_VECTORS_CTE}, {_FEATURES_CTE},
s AS (
  SELECT a.StockCode, b.StockCode AS match_code,
         CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0
              ELSE round(list_dot_product(a.vector, b.vector) / (a.n * b.n), 6) END AS score
  FROM cur a, cur b),
r AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY score DESC, match_code) AS rn FROM s)
SELECT r.StockCode, CAST(r.rn - 1 AS INTEGER) AS rank, r.match_code, f.Description AS description, r.score
FROM r LEFT JOIN features f ON f.StockCode = r.match_code
WHERE r.rn BETWEEN 2 AND 6
"""

DESCRIPTION_NEAR_DUPLICATES_SQL = f"""
WITH {_FEATURES_CTE},
pairs AS (
  SELECT a.StockCode, b.StockCode AS match_code, round(sum(a.weight * b.weight), 6) AS score
  FROM tfidf a JOIN tfidf b ON a.term = b.term AND a.StockCode <> b.StockCode
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY score DESC, match_code) AS rank
  FROM pairs WHERE score >= 0.8)
SELECT r.StockCode, CAST(r.rank AS INTEGER) AS rank, r.match_code, f.Description AS match_text, r.score
FROM ranked r JOIN features f ON f.StockCode = r.match_code
WHERE r.rank <= 3
"""


# Search texts and product descriptions with one TF-IDF model fitted on both.
_SEARCH_CTE = f"""
{_FEATURES_CTE},
qtexts AS (SELECT DISTINCT query_text FROM search_requests WHERE query_text IS NOT NULL),
qtok AS (
  SELECT query_text,
         list_filter(string_split({_clean_sql('query_text')}, ' '), lambda x: NOT list_contains(words, x)) AS tokens
  FROM qtexts, stop),
sdocs AS (
  SELECT 0 AS side, query_text AS id, tokens FROM qtok
  UNION ALL SELECT 1 AS side, StockCode AS id, tokens FROM features),
sterms AS (
  SELECT side, id, unnest(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[\\p{{L}}\\p{{N}}_]+')) AS term
  FROM sdocs),
scounts AS (SELECT side, id, term, count(*) AS cnt FROM sterms GROUP BY ALL),
sdfs AS (SELECT term, count(*) AS df FROM scounts GROUP BY term),
sraw AS (
  SELECT c.side, c.id, c.term,
         c.cnt * (ln((1.0 + (SELECT count(*) FROM sdocs)) / (1.0 + d.df)) + 1.0) AS raw
  FROM scounts c JOIN sdfs d USING (term)),
sw AS (SELECT side, id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY side, id)) AS weight FROM sraw),
sdots AS (
  SELECT a.id AS query_text, b.id AS StockCode, sum(a.weight * b.weight) AS dot
  FROM sw a JOIN sw b ON a.term = b.term AND a.side = 0 AND b.side = 1 GROUP BY ALL),
snorms AS (SELECT side, id, sum(weight * weight) AS nn FROM sw GROUP BY ALL),
sall AS (
  SELECT q.query_text, f.StockCode, coalesce(d.dot, 0.0) AS dot,
         coalesce(qa.nn, 0.0) AS aa, coalesce(pb.nn, 0.0) AS bb
  FROM qtok q CROSS JOIN features f
  LEFT JOIN sdots d ON d.query_text = q.query_text AND d.StockCode = f.StockCode
  LEFT JOIN snorms qa ON qa.side = 0 AND qa.id = q.query_text
  LEFT JOIN snorms pb ON pb.side = 1 AND pb.id = f.StockCode)
"""

SEARCH_TEXT_SIMILARITY_SQL = f"""
WITH {_SEARCH_CTE}
SELECT query_text, StockCode, round(dot, 6) AS score FROM sall
"""

SEARCH_TEXT_DISTANCE_SQL = f"""
WITH {_SEARCH_CTE}
SELECT query_text, StockCode, round(sqrt(greatest(aa + bb - 2 * dot, 0.0)), 6) AS distance FROM sall
"""

SEARCH_TOPK_PRODUCTS_SQL = f"""
WITH {_SEARCH_CTE},
r AS (
  SELECT query_text, StockCode, round(dot, 6) AS score,
         row_number() OVER (PARTITION BY query_text ORDER BY round(dot, 6) DESC, StockCode) AS rank
  FROM sall WHERE round(dot, 6) >= 0.8)
SELECT r.query_text, CAST(r.rank AS INTEGER) AS rank, r.StockCode, f.Description AS match_text, r.score
FROM r JOIN features f USING (StockCode) WHERE r.rank <= 3
"""

INVOICE_TYPED_VALIDATION_SQL = r"""
WITH one AS (SELECT DISTINCT * FROM invoice_lines),
typed AS (
  SELECT source_file, line_no, InvoiceNo, StockCode, Description,
         CASE WHEN regexp_full_match(Quantity, '-?[0-9]+') THEN TRY_CAST(Quantity AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(UnitPrice, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(UnitPrice AS DECIMAL(12, 2)) END
           AS unit_price,
         try_strptime(InvoiceDate, '%m/%d/%y %H:%M') AS invoice_ts,
         CustomerID, Country, coalesce(starts_with(InvoiceNo, 'C'), false) AS is_cancellation
  FROM one)
SELECT *, (quantity IS NOT NULL AND unit_price IS NOT NULL AND invoice_ts IS NOT NULL) AS valid,
       CASE WHEN quantity IS NULL THEN 'Quantity' WHEN unit_price IS NULL THEN 'UnitPrice'
            WHEN invoice_ts IS NULL THEN 'InvoiceDate' END AS reason
FROM typed
"""

MATCH_CLASSIFIER_METRICS_SQL = """
WITH r AS (SELECT model_version, label, predicted_prob AS p FROM match_judgments WHERE label IS NOT NULL),
c AS (
  SELECT model_version,
         CAST(count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE p >= 0.5 AND label = 0) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE p < 0.5 AND label = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE p < 0.5 AND label = 1) AS DOUBLE) AS fn,
         CAST(count(*) AS DOUBLE) AS n,
         avg(-ln(least(greatest(CASE WHEN label = 1 THEN p ELSE 1 - p END, 1e-15), 1 - 1e-15))) AS log_loss
  FROM r GROUP BY model_version),
pos AS (SELECT model_version, p FROM r WHERE label = 1),
neg AS (SELECT model_version, p FROM r WHERE label = 0),
auc AS (
  SELECT pos.model_version,
         avg(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM pos JOIN neg USING (model_version) GROUP BY pos.model_version),
thr AS (SELECT DISTINCT model_version, p AS t FROM r),
curve AS (
  SELECT thr.model_version, thr.t,
         count(*) FILTER (WHERE r.p >= thr.t AND r.label = 1) AS tp_at,
         count(*) FILTER (WHERE r.p >= thr.t) AS n_at
  FROM thr JOIN r USING (model_version) GROUP BY ALL),
steps AS (
  SELECT model_version, t, tp_at, n_at,
         tp_at - coalesce(lag(tp_at) OVER (PARTITION BY model_version ORDER BY t DESC), 0) AS new_tp
  FROM curve),
ap AS (
  SELECT s.model_version,
         sum(s.new_tp * 1.0 / (SELECT count(*) FROM pos WHERE pos.model_version = s.model_version) * s.tp_at / s.n_at) AS pr_auc
  FROM steps s GROUP BY s.model_version),
m AS (
  SELECT c.model_version, tp, fp, tn, fn, n,
         CASE WHEN n <> 0 THEN (tp + tn) / n END AS accuracy,
         CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn <> 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
         log_loss, auc.roc_auc, ap.pr_auc
  FROM c LEFT JOIN auc USING (model_version) LEFT JOIN ap USING (model_version))
SELECT model_version,
       unnest(['true_positives', 'false_positives', 'true_negatives', 'false_negatives', 'example_count', 'accuracy',
               'precision', 'recall', 'f1', 'log_loss', 'roc_auc', 'pr_auc']) AS metric,
       unnest([tp, fp, tn, fn, n, accuracy, precision, recall, f1, log_loss, roc_auc, pr_auc]) AS value
FROM m
"""


_PURCHASES_CTE = """
purchases AS (
  SELECT DISTINCT source_file, line_no, CustomerID, StockCode, InvoiceNo,
         try_strptime(InvoiceDate, '%m/%d/%y %H:%M') AS ts
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND StockCode IS NOT NULL
    AND try_strptime(InvoiceDate, '%m/%d/%y %H:%M') IS NOT NULL AND NOT starts_with(InvoiceNo, 'C'))
"""


def _history_recommend_sql(recent: bool) -> str:
    chosen = (
        "recent AS (SELECT CustomerID, StockCode FROM purchases "
        "QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ts DESC, InvoiceNo DESC, StockCode DESC, "
        "source_file DESC, line_no DESC) <= 10)"
        if recent else "recent AS (SELECT CustomerID, StockCode FROM purchases)"
    )
    return f"""
WITH {_CURRENT_VECTORS_CTE}, {_FEATURES_CTE}, {_PURCHASES_CTE}, {chosen},
bought AS (SELECT CustomerID, StockCode, count(*) AS n FROM recent GROUP BY ALL),
known AS (SELECT c.CustomerID, c.n, v.vector FROM bought c JOIN cur0 v USING (StockCode)),
elems AS (SELECT CustomerID, i, sum(n * vector[i]) / sum(n) AS x FROM known, range(1, 33) r(i) GROUP BY CustomerID, i),
cvec AS (SELECT CustomerID, list(x ORDER BY i) AS vector FROM elems GROUP BY CustomerID),
cn AS (SELECT CustomerID, vector, sqrt(list_dot_product(vector, vector)) AS n FROM cvec),
s AS (
  SELECT q.CustomerID, c.StockCode,
         CASE WHEN q.n = 0 OR c.n = 0 THEN 0.0
              ELSE round(list_dot_product(q.vector, c.vector) / (q.n * c.n), 6) END AS score
  FROM cn q, cur c),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, StockCode) AS rn FROM s)
SELECT r.CustomerID, CAST(r.rn - 1 AS INTEGER) AS rank, r.StockCode, f.Description AS description, r.score
FROM r LEFT JOIN features f USING (StockCode)
WHERE r.rn BETWEEN 2 AND 6
"""


CUSTOMER_HISTORY_RECOMMEND_SQL = _history_recommend_sql(recent=False)
CUSTOMER_RECENT_HISTORY_RECOMMEND_SQL = _history_recommend_sql(recent=True)

BASKET_COOCCURRENCE_TOP_PARTNERS_SQL = """
WITH basket AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE InvoiceNo NOT LIKE 'C%'),
pairs AS (
  SELECT a.StockCode, b.StockCode AS partner_code, count(*) AS shared_invoices
  FROM basket a JOIN basket b USING (InvoiceNo) WHERE a.StockCode <> b.StockCode GROUP BY ALL)
SELECT StockCode, CAST(rank AS INTEGER) AS rank, partner_code, shared_invoices FROM (
  SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY shared_invoices DESC, partner_code) AS rank FROM pairs)
WHERE rank <= 5
"""

ORACLE_SQL = {
    "basket_cooccurrence_top_partners": BASKET_COOCCURRENCE_TOP_PARTNERS_SQL,
    "invoice_null_profile": INVOICE_NULL_PROFILE_SQL,
    "stopword_table_ingest": STOPWORD_SET_SQL,
    "trip_valid_range_filter": VALID_TRIPS_SQL,
    "fare_weighted_mse": FARE_WEIGHTED_MSE_SQL,
    "pickup_window_features": PICKUP_WINDOW_FEATURES_SQL,
    "product_holdout_split": PRODUCT_HOLDOUT_SPLIT_SQL,
    "judged_pair_cosine": JUDGED_PAIR_COSINE_SQL,
    "description_clean": DESCRIPTION_CLEAN_SQL,
    "description_clean_nospace": DESCRIPTION_CLEAN_NOSPACE_SQL,
    "description_term_counts": DESCRIPTION_TERM_COUNTS_SQL,
    "description_tfidf": DESCRIPTION_TFIDF_SQL,
    "description_vocabulary": DESCRIPTION_VOCABULARY_SQL,
    "similar_products_tfidf_top5": SIMILAR_PRODUCTS_TFIDF_TOP5_SQL,
    "trip_time_features": TRIP_TIME_FEATURES_SQL,
    "dropoff_window_features": DROPOFF_WINDOW_FEATURES_SQL,
    "fare_regression_metrics": FARE_REGRESSION_METRICS_SQL,
    "judged_pair_euclidean": JUDGED_PAIR_EUCLIDEAN_SQL,
    "product_cosine_all_pairs": PRODUCT_COSINE_ALL_PAIRS_SQL,
    "item_recommend_all": ITEM_RECOMMEND_ALL_SQL,
    "trip_pickup_feature_asof": TRIP_PICKUP_FEATURE_ASOF_SQL,
    "pickup_feature_job": PICKUP_FEATURE_JOB_SQL,
    "dropoff_feature_job": DROPOFF_FEATURE_JOB_SQL,
    "trip_feature_training_set": TRIP_FEATURE_TRAINING_SET_SQL,
    "product_euclidean_all_pairs": PRODUCT_EUCLIDEAN_ALL_PAIRS_SQL,
    "product_index_search": PRODUCT_INDEX_SEARCH_SQL,
    "product_index_search_l2": PRODUCT_INDEX_SEARCH_L2_SQL,
    "product_vector_recommend": PRODUCT_VECTOR_RECOMMEND_SQL,
    "description_near_duplicates": DESCRIPTION_NEAR_DUPLICATES_SQL,
    "search_text_similarity": SEARCH_TEXT_SIMILARITY_SQL,
    "search_text_distance": SEARCH_TEXT_DISTANCE_SQL,
    "search_topk_products": SEARCH_TOPK_PRODUCTS_SQL,
    "invoice_typed_validation": INVOICE_TYPED_VALIDATION_SQL,
    "match_classifier_metrics": MATCH_CLASSIFIER_METRICS_SQL,
    "customer_history_recommend": CUSTOMER_HISTORY_RECOMMEND_SQL,
    "customer_recent_history_recommend": CUSTOMER_RECENT_HISTORY_RECOMMEND_SQL,
}
