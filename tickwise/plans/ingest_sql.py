"""Cross-check SQL (DuckDB dialect) for payload ingest; see ``equities_sql``.

DuckDB's JSON functions keep object keys in document order, so the first 30
entries of each price response can be stated directly.
"""

#: Each price response classified, and its first 30 entries typed and checked.
_PRICE_ENTRIES_SQL = r"""
WITH p AS (
  SELECT payload_id, symbol, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS doc_type
  FROM price_payloads
),
s AS (
  SELECT payload_id, symbol, doc_type,
         CASE WHEN doc_type = 'OBJECT' THEN json_extract(payload, '$."Time Series (Daily)"') END AS series
  FROM p
),
k AS (
  SELECT payload_id, symbol, doc_type, series,
         CASE WHEN json_type(series) = 'OBJECT' THEN json_keys(series) END AS keys
  FROM s
),
e AS (
  SELECT payload_id, symbol, i, keys[i] AS dkey, json_extract(series, '$."' || keys[i] || '"') AS entry
  FROM k, unnest(range(1, least(len(keys), 30) + 1)) AS r(i)
  WHERE keys IS NOT NULL
),
typed AS (
  SELECT payload_id, symbol, i,
         CASE WHEN regexp_full_match(dkey, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(dkey AS DATE) END AS date,
         CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$."1. open"') END AS o,
         CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$."2. high"') END AS h,
         CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$."3. low"') END AS l,
         CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$."4. close"') END AS c,
         CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$."5. volume"') END AS v
  FROM e
),
checked AS (
  SELECT *, date IS NOT NULL
            AND coalesce(regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
            AND coalesce(regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
            AND coalesce(regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
            AND coalesce(regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
            AND coalesce(regexp_full_match(v, '[+-]?[0-9]+'), false) AS ok
  FROM typed
),
reasons AS (
  SELECT k.payload_id, k.symbol,
         CASE WHEN k.doc_type IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
              WHEN k.keys IS NULL THEN 'missing_key'
              WHEN EXISTS (SELECT 1 FROM checked c WHERE c.payload_id = k.payload_id AND NOT c.ok) THEN 'bad_value'
         END AS reason
  FROM k
)
"""

#: Price responses that yield no bars, with the first failing reason.
PRICE_PAYLOAD_REJECTS_SQL = _PRICE_ENTRIES_SQL + """
SELECT payload_id, symbol, reason FROM reasons WHERE reason IS NOT NULL
"""

#: Typed bars of the first 30 entries of every good price response.
PRICE_PAYLOAD_INGEST_SQL = _PRICE_ENTRIES_SQL + """
SELECT c.payload_id, c.symbol, c.date, CAST(c.o AS DOUBLE) AS open, CAST(c.h AS DOUBLE) AS high,
       CAST(c.l AS DOUBLE) AS low, CAST(c.c AS DOUBLE) AS close, CAST(c.v AS BIGINT) AS volume
FROM checked c JOIN reasons r ON r.payload_id = c.payload_id WHERE r.reason IS NULL
"""

#: Per requested symbol: payloads, rejected payloads and the dates the good ones cover.
PAYLOAD_COVERAGE_SQL = f"""
WITH bars AS ({PRICE_PAYLOAD_INGEST_SQL}),
rejects AS ({PRICE_PAYLOAD_REJECTS_SQL}),
requests AS (
  SELECT p.symbol, count(*) AS payloads, count(r.payload_id) AS rejected
  FROM price_payloads p LEFT JOIN rejects r ON r.payload_id = p.payload_id
  GROUP BY p.symbol
),
covered AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS distinct_dates
  FROM bars GROUP BY symbol
)
SELECT q.symbol, q.payloads, q.rejected, c.first_date, c.last_date, coalesce(c.distinct_dates, 0) AS distinct_dates
FROM requests q LEFT JOIN covered c ON c.symbol = q.symbol
"""


#: Each indicator response classified, and its newest 30 observations (markers dropped after the cap) typed.
_INDICATOR_ENTRIES_SQL = r"""
WITH p AS (
  SELECT payload_id, series_id, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS doc_type
  FROM indicator_payloads
),
s AS (
  SELECT payload_id, series_id, doc_type,
         CASE WHEN doc_type = 'OBJECT' AND json_type(payload, '$.observations') = 'ARRAY'
              THEN json_extract(payload, '$.observations') END AS obs
  FROM p
),
items AS (
  SELECT payload_id, series_id, i,
         json_extract_string(obs, '$[' || (i - 1) || '].date') AS d,
         json_extract_string(obs, '$[' || (i - 1) || '].value') AS v
  FROM s, unnest(range(1, CAST(json_array_length(obs) AS BIGINT) + 1)) AS r(i)
  WHERE obs IS NOT NULL
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY d DESC NULLS LAST, i) AS rank
  FROM items
),
kept AS (
  SELECT payload_id, series_id,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d AS DATE) END AS date,
         CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v AS DOUBLE) END AS value
  FROM newest WHERE rank <= 30 AND v IS DISTINCT FROM '.'
),
reasons AS (
  SELECT s.payload_id, s.series_id,
         CASE WHEN s.doc_type IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
              WHEN s.obs IS NULL THEN 'missing_key'
              WHEN EXISTS (SELECT 1 FROM kept k WHERE k.payload_id = s.payload_id
                           AND (k.date IS NULL OR k.value IS NULL)) THEN 'bad_value'
         END AS reason
  FROM s
)
"""

#: Indicator responses that are malformed, lack observations or carry bad values.
INDICATOR_PAYLOAD_REJECTS_SQL = _INDICATOR_ENTRIES_SQL + """
SELECT payload_id, series_id, reason FROM reasons WHERE reason IS NOT NULL
"""

#: Named observations of good indicator responses of catalogued series.
INDICATOR_PAYLOAD_INGEST_SQL = _INDICATOR_ENTRIES_SQL + """
SELECT k.payload_id, k.series_id, c.indicator_name, k.date, k.value
FROM kept k JOIN reasons r ON r.payload_id = k.payload_id JOIN series_catalogue c ON c.series_id = k.series_id
WHERE r.reason IS NULL
"""
