"""Reference SQL (DuckDB dialect) stating what the batch reports return.

Each constant is a complete query over views named like the input tables. The
test suite runs them in DuckDB and compares with the Spark plans; they are a
second, independent statement of each result, not used by the jobs.
"""

# Parses flight_text lines into the typed record. Integers must be ASCII digits,
# delays plain decimals (no NaN or infinities), codes are upper-cased, empty is NULL.
FLIGHTS_CTE = r"""
WITH pieces AS (
  SELECT file_name, line_no, line, string_split(line, ' ') AS p FROM flight_text
),
raw AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS month,
    CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS day,
    CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS day_of_week,
    upper(NULLIF(p[5], '')) AS carrier,
    upper(NULLIF(p[6], '')) AS origin,
    upper(NULLIF(p[7], '')) AS dest,
    CASE WHEN regexp_full_match(p[8], '[0-9]+') THEN TRY_CAST(p[8] AS INTEGER) END AS dep_time,
    CASE WHEN regexp_full_match(p[9], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(p[9] AS DOUBLE) END AS dep_delay0,
    CASE WHEN regexp_full_match(p[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(p[10] AS DOUBLE) END AS arr_delay0,
    len(p) AS n_pieces, p[11] AS last_piece
  FROM pieces
),
flights AS (
  SELECT file_name, line_no, line, year, month, day, day_of_week, carrier, origin, dest, dep_time,
    CASE WHEN NOT isinf(dep_delay0) AND NOT isnan(dep_delay0) THEN dep_delay0 END AS dep_delay,
    CASE WHEN NOT isinf(arr_delay0) AND NOT isnan(arr_delay0) THEN arr_delay0 END AS arr_delay,
    CASE WHEN year <= 9999 THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END
      AS flight_date,
    n_pieces, last_piece
  FROM raw
)
"""

LOAD_FLIGHTS_SQL = FLIGHTS_CTE + """
SELECT file_name, line_no, year, month, day, day_of_week, carrier, origin, dest, dep_time,
       dep_delay, arr_delay, flight_date
FROM flights
"""

AIRPORT_FLIGHT_COUNTS_SQL = FLIGHTS_CTE + """
, ends AS (
  SELECT origin AS airport FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
  UNION ALL
  SELECT dest FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
)
SELECT airport, count(*) AS flights FROM ends GROUP BY airport
"""

TOP_AIRPORTS_SQL = FLIGHTS_CTE + """
, ends AS (
  SELECT origin AS airport FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
  UNION ALL
  SELECT dest FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
), counts AS (SELECT airport, count(*) AS flights FROM ends GROUP BY airport)
SELECT airport, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, airport DESC) AS INTEGER) AS rank
FROM counts ORDER BY flights DESC, airport DESC LIMIT 10
"""

CARRIER_PERFORMANCE_SQL = FLIGHTS_CTE + """
SELECT carrier, count(*) AS measured, avg(arr_delay) AS mean_delay
FROM flights WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY carrier
"""

BEST_CARRIERS_SQL = FLIGHTS_CTE + """
, means AS (SELECT carrier, avg(arr_delay) AS mean_delay FROM flights
            WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY carrier)
SELECT carrier, mean_delay,
       CAST(row_number() OVER (ORDER BY mean_delay, carrier) AS INTEGER) AS rank
FROM means ORDER BY mean_delay, carrier LIMIT 10
"""

WEEKDAY_DELAY_SQL = FLIGHTS_CTE + """
SELECT day_of_week, avg(arr_delay) AS mean_delay FROM flights
WHERE day_of_week IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY day_of_week ORDER BY day_of_week LIMIT 10
"""

BEST_CARRIERS_BY_ORIGIN_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, carrier, avg(dep_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
            GROUP BY origin, carrier),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_delay, carrier)
                          AS INTEGER) AS rank FROM means)
SELECT origin, rank, carrier, mean_delay FROM ranked WHERE rank <= 10
"""

BEST_DESTINATIONS_BY_ORIGIN_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, dest, avg(dep_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL
            GROUP BY origin, dest),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_delay, dest)
                          AS INTEGER) AS rank FROM means)
SELECT origin, rank, dest, mean_delay FROM ranked WHERE rank <= 10
"""

BEST_CARRIERS_BY_ROUTE_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, dest, carrier, avg(arr_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
              AND arr_delay IS NOT NULL
            GROUP BY origin, dest, carrier),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY origin, dest
                                             ORDER BY mean_delay, carrier) AS INTEGER) AS rank
           FROM means)
SELECT origin, dest, rank, carrier, mean_delay FROM ranked WHERE rank <= 10
"""

ROUTE_DELAY_SQL = FLIGHTS_CTE + """
SELECT origin, dest, avg(arr_delay) AS mean_delay FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest
"""

ROUTE_DELAY_MIN_COUNT_SQL = FLIGHTS_CTE + """
SELECT origin, dest, count(*) AS measured, avg(arr_delay) AS mean_delay FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest HAVING count(*) >= 100
"""

BUSIEST_ROUTES_SQL = FLIGHTS_CTE + """
, counts AS (SELECT origin, dest, count(*) AS flights FROM flights
             WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest)
SELECT origin, dest, flights,
       CAST(row_number() OVER (ORDER BY flights DESC, origin DESC, dest DESC) AS INTEGER) AS rank
FROM counts ORDER BY flights DESC, origin DESC, dest DESC LIMIT 10
"""

WORST_ROUTES_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, dest, count(*) AS measured, avg(arr_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
            GROUP BY origin, dest HAVING count(*) >= 100)
SELECT origin, dest, measured, mean_delay,
       CAST(row_number() OVER (ORDER BY mean_delay DESC, origin DESC, dest DESC) AS INTEGER) AS rank
FROM means ORDER BY mean_delay DESC, origin DESC, dest DESC LIMIT 10
"""

BEST_CARRIERS_BY_ORIGIN_MIN_COUNT_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, carrier, count(*) AS measured, avg(dep_delay) AS mean_delay
            FROM flights
            WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
            GROUP BY origin, carrier HAVING count(*) >= 100),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_delay, carrier)
                          AS INTEGER) AS rank FROM means)
SELECT origin, rank, carrier, measured, mean_delay FROM ranked WHERE rank <= 10
"""

MONTHLY_CARRIER_DELAY_SQL = FLIGHTS_CTE + """
SELECT carrier, year, month, count(*) AS measured, avg(arr_delay) AS mean_delay FROM flights
WHERE carrier IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier, year, month
"""

HOURLY_DEPARTURE_DELAY_SQL = FLIGHTS_CTE + """
SELECT CAST(dep_time // 100 AS INTEGER) AS hour, count(*) AS measured,
       avg(dep_delay) AS mean_delay
FROM flights WHERE dep_time BETWEEN 0 AND 2400 AND dep_delay IS NOT NULL
GROUP BY 1
"""

CARRIER_WEEKDAY_DELAY_SQL = FLIGHTS_CTE + """
SELECT carrier, day_of_week, count(*) AS measured, avg(arr_delay) AS mean_delay FROM flights
WHERE carrier IS NOT NULL AND day_of_week IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier, day_of_week
"""

DAILY_AIRPORT_TRAFFIC_SQL = FLIGHTS_CTE + """
, ok AS (SELECT * FROM flights
         WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL),
ends AS (SELECT origin AS airport, flight_date, 1 AS dep, 0 AS arr FROM ok
         UNION ALL SELECT dest, flight_date, 0, 1 FROM ok)
SELECT airport, flight_date, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals
FROM ends GROUP BY airport, flight_date
"""

ORIGIN_DEPARTURE_DELAY_SQL = FLIGHTS_CTE + """
SELECT origin, count(*) AS measured, avg(dep_delay) AS mean_delay FROM flights
WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY origin
"""

QUARANTINE_FLIGHT_LINES_SQL = FLIGHTS_CTE + """
, judged AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_full_match(line, ' *') THEN 'empty'
         WHEN n_pieces <> 11 OR last_piece <> '' THEN 'malformed'
         WHEN flight_date IS NULL THEN 'bad_date'
         WHEN dep_time IS NULL OR dep_time > 2400 THEN 'bad_time'
         WHEN carrier IS NULL OR origin IS NULL OR dest IS NULL THEN 'bad_code' END AS reason
  FROM flights)
SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""

FLIGHT_LINE_QUALITY_SQL = FLIGHTS_CTE + """
, judged AS (
  SELECT *,
    CASE WHEN regexp_full_match(line, ' *') THEN 'empty'
         WHEN n_pieces <> 11 OR last_piece <> '' THEN 'malformed'
         WHEN flight_date IS NULL THEN 'bad_date'
         WHEN dep_time IS NULL OR dep_time > 2400 THEN 'bad_time'
         WHEN carrier IS NULL OR origin IS NULL OR dest IS NULL THEN 'bad_code' END AS reason,
    row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS occurrence
  FROM flights)
SELECT file_name, count(*) AS lines, count(reason) AS rejected,
  count(*) FILTER (WHERE reason IS NULL AND dep_delay IS NULL) AS missing_dep_delay,
  count(*) FILTER (WHERE reason IS NULL AND arr_delay IS NULL) AS missing_arr_delay,
  count(*) FILTER (WHERE occurrence > 1) AS repeated,
  min(flight_date) AS earliest_date, max(flight_date) AS latest_date
FROM judged GROUP BY file_name
"""

DUPLICATE_FLIGHT_LINES_SQL = """
SELECT line, count(*) AS copies,
  arg_min(file_name, (file_name, line_no)) AS first_file,
  arg_min(line_no, (file_name, line_no)) AS first_line_no,
  arg_max(file_name, (file_name, line_no)) AS last_file,
  arg_max(line_no, (file_name, line_no)) AS last_line_no
FROM flight_text WHERE NOT regexp_full_match(line, ' *')
GROUP BY line HAVING count(*) >= 2
"""

# Trips of 2008 with arrival delay rounded half up; the latest write per slot wins.
TRIPS_ARRIVAL_CTE = FLIGHTS_CTE + """
, rows AS (
  SELECT origin, dest, flight_date, dep_time, file_name, line_no,
         CAST(floor(arr_delay + 0.5) AS INTEGER) AS delay
  FROM flights
  WHERE year = 2008 AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
    AND dep_time IS NOT NULL AND arr_delay IS NOT NULL),
trips AS (
  SELECT origin, dest, flight_date, dep_time,
         arg_max(delay, (file_name, line_no, delay)) AS delay
  FROM rows GROUP BY origin, dest, flight_date, dep_time)
"""

TRIPS_ARRIVAL_SQL = TRIPS_ARRIVAL_CTE + """
SELECT origin, dest, flight_date, dep_time, delay FROM trips
"""

TRIPS_DEPARTURE_SQL = FLIGHTS_CTE + """
, rows AS (
  SELECT origin, dest, flight_date, dep_time, file_name, line_no,
         CAST(coalesce(round_even(dep_delay, 0), 0) AS INTEGER) AS delay
  FROM flights
  WHERE year = 2008 AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
    AND dep_time IS NOT NULL)
SELECT origin, dest, flight_date, dep_time,
       arg_max(delay, (file_name, line_no, delay)) AS delay
FROM rows GROUP BY origin, dest, flight_date, dep_time
"""

SLOT_MEAN_DELAY_SQL = FLIGHTS_CTE + """
SELECT origin, dest, flight_date, dep_time, count(*) AS flights,
       avg(floor(arr_delay + 0.5)) AS mean_delay
FROM flights
WHERE year = 2008 AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
  AND dep_time IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest, flight_date, dep_time
"""

TRIPS_SLOT_COLLISIONS_SQL = FLIGHTS_CTE + """
SELECT origin, dest, flight_date, dep_time, count(*) AS flights,
       count(DISTINCT carrier) AS carriers, count(arr_delay) AS measured
FROM flights
WHERE year = 2008 AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
  AND dep_time IS NOT NULL
GROUP BY origin, dest, flight_date, dep_time HAVING count(*) >= 2
"""

BEST_LEGS_CTE = TRIPS_ARRIVAL_CTE + """
, parts AS (
  SELECT *, 'am' AS day_part FROM trips WHERE dep_time BETWEEN 0 AND 1200
  UNION ALL
  SELECT *, 'pm' AS day_part FROM trips WHERE dep_time BETWEEN 1200 AND 2400),
legs AS (
  SELECT origin, dest, flight_date, day_part,
         arg_min(dep_time, (delay, dep_time)) AS dep_time,
         min(delay) AS delay
  FROM parts GROUP BY origin, dest, flight_date, day_part)
"""

BEST_LEGS_SQL = BEST_LEGS_CTE + """
SELECT origin, dest, flight_date, day_part, dep_time, delay FROM legs
"""

ALL_TWO_LEG_SQL = BEST_LEGS_CTE + """
SELECT a.origin AS x, a.dest AS y, b.dest AS z, a.flight_date,
       a.dep_time AS leg1_dep_time, a.delay AS leg1_delay,
       b.flight_date AS leg2_date, b.dep_time AS leg2_dep_time, b.delay AS leg2_delay
FROM legs a JOIN legs b
  ON a.day_part = 'am' AND b.day_part = 'pm' AND b.origin = a.dest
 AND b.flight_date = CAST(a.flight_date + INTERVAL 2 DAY AS DATE)
"""

# Requests: trimmed, upper-cased, split at white space runs; token count and date checked.
REQUESTS_CTE = r"""
WITH tok AS (
  SELECT request_id, task,
    CASE WHEN regexp_replace(input_text, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(upper(regexp_replace(input_text, '^\s+|\s+$', '', 'g')), '\s+')
    END AS t,
    CASE task WHEN 'q21' THEN 1 WHEN 'q22' THEN 1 WHEN 'q23' THEN 2 WHEN 'q24' THEN 2
              WHEN 'q32' THEN 4 END AS needed
  FROM lookup_requests),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(t[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(t[4] AS DATE) END AS d
  FROM tok),
parsed AS (
  SELECT request_id, task,
    CASE WHEN needed IS NULL THEN 'unknown_task'
         WHEN len(t) <> needed THEN 'wrong_token_count'
         WHEN needed = 4 AND d IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
    t, needed, d
  FROM dated),
requests AS (
  SELECT request_id, task, status,
    CASE WHEN status = 'ok' THEN t[1] END AS x,
    CASE WHEN status = 'ok' AND needed >= 2 THEN t[2] END AS y,
    CASE WHEN status = 'ok' AND needed = 4 THEN t[3] END AS z,
    CASE WHEN status = 'ok' AND needed = 4 THEN d END AS flight_date
  FROM parsed)
"""

PARSE_LOOKUP_REQUESTS_SQL = REQUESTS_CTE + """
SELECT request_id, task, status, x, y, z, flight_date FROM requests
"""

# The request CTEs continued after another WITH list.
MORE_REQUESTS_CTE = REQUESTS_CTE.replace("WITH tok AS", ", tok AS")

LOOKUP_TWO_LEG_SQL = BEST_LEGS_CTE + MORE_REQUESTS_CTE + """
SELECT r.request_id, a.dep_time AS leg1_dep_time, a.delay AS leg1_delay,
       CAST(r.flight_date + INTERVAL 2 DAY AS DATE) AS leg2_date,
       b.dep_time AS leg2_dep_time, b.delay AS leg2_delay
FROM requests r
LEFT JOIN legs a ON a.day_part = 'am' AND a.origin = r.x AND a.dest = r.y
                AND a.flight_date = r.flight_date
LEFT JOIN legs b ON b.day_part = 'pm' AND b.origin = r.y AND b.dest = r.z
                AND b.flight_date = CAST(r.flight_date + INTERVAL 2 DAY AS DATE)
WHERE r.task = 'q32' AND r.status = 'ok'
"""

LOOKUP_ROUTE_DELAY_SQL = FLIGHTS_CTE + MORE_REQUESTS_CTE + """
, means AS (SELECT origin, dest, avg(arr_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
            GROUP BY origin, dest)
SELECT r.request_id, m.mean_delay FROM requests r
JOIN means m ON m.origin = r.x AND m.dest = r.y
WHERE r.task = 'q24' AND r.status = 'ok'
"""

LOOKUP_ORIGIN_CARRIERS_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, carrier, avg(dep_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
            GROUP BY origin, carrier),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_delay, carrier)
                          AS INTEGER) AS rank FROM means)
""" + MORE_REQUESTS_CTE + """
SELECT r.request_id, k.rank, k.carrier, k.mean_delay FROM requests r
JOIN ranked k ON k.origin = r.x AND k.rank <= 10
WHERE r.task = 'q21' AND r.status = 'ok'
"""

# The flight CTE over distinct topic messages: a message is one (partition, offset);
# its repeated rows are exact copies, so DISTINCT keeps one of each.
MESSAGE_FLIGHTS_CTE = (
    FLIGHTS_CTE
    .replace("FROM flight_text",
             "FROM (SELECT DISTINCT kafka_partition, kafka_offset, broker_time, line "
             "FROM flight_messages)")
    .replace("file_name, line_no", "kafka_partition, kafka_offset, broker_time"))


def over_messages(statement: str) -> str:
    """The same statement over the distinct messages of the topic."""
    return statement.replace(FLIGHTS_CTE, MESSAGE_FLIGHTS_CTE)


STREAM_TOP_AIRPORTS_SQL = over_messages(TOP_AIRPORTS_SQL)
STREAM_AIRPORT_FLIGHT_COUNTS_SQL = over_messages(AIRPORT_FLIGHT_COUNTS_SQL)
STREAM_BEST_CARRIERS_SQL = over_messages(BEST_CARRIERS_SQL)
STREAM_CARRIER_PERFORMANCE_SQL = over_messages(CARRIER_PERFORMANCE_SQL)
STREAM_WEEKDAY_DELAY_SQL = over_messages(WEEKDAY_DELAY_SQL)
STREAM_BEST_CARRIERS_BY_ORIGIN_SQL = over_messages(BEST_CARRIERS_BY_ORIGIN_SQL)
STREAM_BEST_DESTINATIONS_BY_ORIGIN_SQL = over_messages(BEST_DESTINATIONS_BY_ORIGIN_SQL)
STREAM_BEST_CARRIERS_BY_ROUTE_SQL = over_messages(BEST_CARRIERS_BY_ROUTE_SQL)
STREAM_ROUTE_DELAY_SQL = over_messages(ROUTE_DELAY_SQL)
STREAM_BUSIEST_ROUTES_SQL = over_messages(BUSIEST_ROUTES_SQL)

STREAM_LOAD_FLIGHTS_SQL = MESSAGE_FLIGHTS_CTE + """
SELECT kafka_partition, kafka_offset, broker_time, year, month, day, day_of_week, carrier,
       origin, dest, dep_time, dep_delay, arr_delay, flight_date
FROM flights
"""

STREAM_QUARANTINE_LINES_SQL = over_messages(QUARANTINE_FLIGHT_LINES_SQL).replace(
    "SELECT file_name, line_no, line,", "SELECT kafka_partition, kafka_offset, line,").replace(
    "SELECT file_name, line_no, reason, line FROM judged",
    "SELECT kafka_partition, kafka_offset, reason, line FROM judged")

STREAM_LATENESS_REPORT_SQL = MESSAGE_FLIGHTS_CTE + """
, lags AS (SELECT flight_date, CAST(CAST(broker_time AS DATE) - flight_date AS INTEGER) AS lag_days
           FROM flights WHERE flight_date IS NOT NULL)
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS messages, count(*) FILTER (WHERE lag_days > 1) AS lag_over_1,
       max(lag_days) AS max_lag_days
FROM lags GROUP BY 1, 2
"""

# Stream trips: departure delay rounded half to even (missing is 0); the message with
# the greatest (broker_time, partition, offset), then the greater delay, wins a slot.
STREAM_TRIPS_SQL = MESSAGE_FLIGHTS_CTE + """
, rows AS (
  SELECT origin, dest, flight_date, dep_time, broker_time, kafka_partition, kafka_offset,
         CAST(coalesce(round_even(dep_delay, 0), 0) AS INTEGER) AS delay
  FROM flights
  WHERE year = 2008 AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
    AND dep_time IS NOT NULL)
SELECT origin, dest, flight_date, dep_time,
       arg_max(delay, (broker_time, kafka_partition, kafka_offset, delay)) AS delay
FROM rows GROUP BY origin, dest, flight_date, dep_time
"""

LOOKUP_ORIGIN_DESTINATIONS_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, dest, avg(dep_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL
            GROUP BY origin, dest),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_delay, dest)
                          AS INTEGER) AS rank FROM means)
""" + MORE_REQUESTS_CTE + """
SELECT r.request_id, k.rank, k.dest, k.mean_delay FROM requests r
JOIN ranked k ON k.origin = r.x AND k.rank <= 10
WHERE r.task = 'q22' AND r.status = 'ok'
"""

LOOKUP_ROUTE_CARRIERS_SQL = FLIGHTS_CTE + """
, means AS (SELECT origin, dest, carrier, avg(arr_delay) AS mean_delay FROM flights
            WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
              AND arr_delay IS NOT NULL
            GROUP BY origin, dest, carrier),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY origin, dest
                                             ORDER BY mean_delay, carrier) AS INTEGER) AS rank
           FROM means)
""" + MORE_REQUESTS_CTE + """
SELECT r.request_id, k.rank, k.carrier, k.mean_delay FROM requests r
JOIN ranked k ON k.origin = r.x AND k.dest = r.y AND k.rank <= 10
WHERE r.task = 'q23' AND r.status = 'ok'
"""

# Best legs over the stream-filled trips table.
STREAM_LEGS_CTE = STREAM_TRIPS_SQL.replace("""
SELECT origin, dest, flight_date, dep_time,
       arg_max(delay, (broker_time, kafka_partition, kafka_offset, delay)) AS delay
FROM rows GROUP BY origin, dest, flight_date, dep_time
""", """
, trips AS (
  SELECT origin, dest, flight_date, dep_time,
         arg_max(delay, (broker_time, kafka_partition, kafka_offset, delay)) AS delay
  FROM rows GROUP BY origin, dest, flight_date, dep_time),
parts AS (
  SELECT *, 'am' AS day_part FROM trips WHERE dep_time BETWEEN 0 AND 1200
  UNION ALL
  SELECT *, 'pm' AS day_part FROM trips WHERE dep_time BETWEEN 1200 AND 2400),
legs AS (
  SELECT origin, dest, flight_date, day_part,
         arg_min(dep_time, (delay, dep_time)) AS dep_time, min(delay) AS delay
  FROM parts GROUP BY origin, dest, flight_date, day_part)
""")

ALL_TWO_LEG_DEPARTURE_SQL = ALL_TWO_LEG_SQL.replace(BEST_LEGS_CTE, STREAM_LEGS_CTE)
LOOKUP_TWO_LEG_DEPARTURE_SQL = LOOKUP_TWO_LEG_SQL.replace(BEST_LEGS_CTE, STREAM_LEGS_CTE)

# Reachability within three legs over 2008 routes, origin and dest different.
REACHABLE_AIRPORTS_SQL = FLIGHTS_CTE + """
, edges AS (SELECT DISTINCT origin, dest FROM flights
            WHERE year = 2008 AND origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest),
paths AS (
  SELECT origin, dest, 1 AS legs FROM edges
  UNION ALL
  SELECT a.origin, b.dest, 2 FROM edges a JOIN edges b ON a.dest = b.origin
  UNION ALL
  SELECT a.origin, c.dest, 3 FROM edges a JOIN edges b ON a.dest = b.origin
                                          JOIN edges c ON b.dest = c.origin)
SELECT origin, dest, CAST(min(legs) AS INTEGER) AS legs FROM paths
WHERE origin <> dest GROUP BY origin, dest
"""

# Means rounded for text: floor(x * 100 + 0.5) / 100 with exactly two decimals.
_V = "CAST(CAST(floor({x} * 100 + 0.5) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2))"

PUBLISH_RANKED_LISTS_SQL = FLIGHTS_CTE + """
, q21 AS (SELECT origin, carrier AS member, avg(dep_delay) AS m FROM flights
          WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
          GROUP BY ALL),
q22 AS (SELECT origin, dest AS member, avg(dep_delay) AS m FROM flights
        WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL),
q23 AS (SELECT origin || '_' || dest AS origin, carrier AS member, avg(arr_delay) AS m FROM flights
        WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
          AND arr_delay IS NOT NULL GROUP BY origin, dest, carrier),
ranked AS (
  SELECT 'q21' AS task, *, row_number() OVER (PARTITION BY origin ORDER BY m, member) AS r FROM q21
  UNION ALL
  SELECT 'q22', *, row_number() OVER (PARTITION BY origin ORDER BY m, member) FROM q22
  UNION ALL
  SELECT 'q23', *, row_number() OVER (PARTITION BY origin ORDER BY m, member) FROM q23)
SELECT task, origin AS result_key,
       string_agg(member || '=' || CAST(""" + _V.format(x="m") + """ AS VARCHAR), ' ' ORDER BY r)
         AS result_value
FROM ranked WHERE r <= 10 GROUP BY task, origin
UNION ALL
SELECT 'q24', origin || '_' || dest, CAST(""" + _V.format(x="avg(arr_delay)") + """ AS VARCHAR)
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest
"""

LOAD_RANKED_LISTS_SQL = PUBLISH_RANKED_LISTS_SQL.replace("""SELECT task, origin AS result_key,
       string_agg(member || '=' || CAST(""" + _V.format(x="m") + """ AS VARCHAR), ' ' ORDER BY r)
         AS result_value
FROM ranked WHERE r <= 10 GROUP BY task, origin
UNION ALL
SELECT 'q24', origin || '_' || dest, CAST(""" + _V.format(x="avg(arr_delay)") + """ AS VARCHAR)
""", """SELECT task, origin AS result_key, CAST(r AS INTEGER) AS rank, member,
       CAST(""" + _V.format(x="m") + """ AS DOUBLE) AS value
FROM ranked WHERE r <= 10
UNION ALL
SELECT 'q24', origin || '_' || dest, 1, NULL,
       CAST(""" + _V.format(x="avg(arr_delay)") + """ AS DOUBLE)
""")

REPORT_TEXT_SQL = FLIGHTS_CTE + """
, ends AS (SELECT origin AS airport FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
           UNION ALL SELECT dest FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL),
airports AS (SELECT airport, count(*) AS n,
                    row_number() OVER (ORDER BY count(*) DESC, airport DESC) AS r
             FROM ends GROUP BY airport),
carriers AS (SELECT carrier, avg(arr_delay) AS m,
                    row_number() OVER (ORDER BY avg(arr_delay), carrier) AS r
             FROM flights WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY carrier),
weekdays AS (SELECT day_of_week, avg(arr_delay) AS m,
                    row_number() OVER (ORDER BY day_of_week) AS r
             FROM flights WHERE day_of_week IS NOT NULL AND arr_delay IS NOT NULL
             GROUP BY day_of_week)
SELECT 'q11' AS report, CAST(r AS INTEGER) AS line_no, printf('%4s: %8d', airport, n) AS text
FROM airports WHERE r <= 10
UNION ALL
SELECT 'q12', CAST(r AS INTEGER), printf('%8s: %05.2f', carrier, """ + _V.format(x="m") + """)
FROM carriers WHERE r <= 10
UNION ALL
SELECT 'q13', CAST(r AS INTEGER), printf('%4d: %05.2f', day_of_week, """ + _V.format(x="m") + """)
FROM weekdays WHERE r <= 10
"""

# CSV members split into unquoted fields: a field is double-quoted (doubled quotes
# inside) or runs to the next comma; kept columns 0, 2, 3, 4, 6, 11, 17, 23, 26, 37.
CSV_FIELDS_CTE = r"""
WITH members AS (
  SELECT archive_path, member_name, line_no, line,
         lower(member_name) LIKE '%.csv' AS is_csv
  FROM archive_lines),
split AS (
  SELECT *, list_transform(
      regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM members WHERE is_csv),
records AS (
  SELECT archive_path, member_name, line_no,
    concat_ws('', list_transform([1, 3, 4, 5, 7, 12, 18, 24, 27, 38],
                                 lambda i: replace(coalesce(fields[i], ''), ' ', '~') || ' ')) AS record
  FROM split WHERE line_no > 1)
"""

EXTRACT_ARCHIVES_SQL = CSV_FIELDS_CTE + """
SELECT archive_path, member_name, line_no, record FROM records
"""

ARCHIVE_INGEST_TOTALS_SQL = CSV_FIELDS_CTE + """
SELECT (SELECT coalesce(sum(octet_length(encode(line)) + 1), 0) FROM split) AS raw_bytes,
       (SELECT coalesce(sum(octet_length(encode(record)) + 1), 0) FROM records) AS extracted_bytes,
       (SELECT count(*) FROM records) AS extracted_lines
"""

ARCHIVE_MEMBER_REPORT_SQL = CSV_FIELDS_CTE + """
SELECT m.archive_path, m.member_name, bool_or(m.is_csv) AS is_csv,
       CAST(max(CASE WHEN m.line_no = 1 THEN len(s.fields) END) AS INTEGER) AS header_fields,
       count(*) FILTER (WHERE m.is_csv AND m.line_no > 1) AS data_rows,
       count(*) FILTER (WHERE m.is_csv AND m.line_no > 1 AND len(s.fields) < 38) AS short_rows
FROM members m
LEFT JOIN split s USING (archive_path, member_name, line_no)
GROUP BY m.archive_path, m.member_name
"""

# Archive records parsed exactly like flight_text lines.
ARCHIVE_FLIGHTS_CTE = CSV_FIELDS_CTE + (
    FLIGHTS_CTE
    .replace("WITH pieces AS (", ", pieces AS (")
    .replace("FROM flight_text", "FROM (SELECT archive_path, member_name, line_no, record AS line "
                                 "FROM records)")
    .replace("file_name, line_no", "archive_path, member_name, line_no"))

INGEST_ARCHIVES_TO_FLIGHTS_SQL = ARCHIVE_FLIGHTS_CTE + """
SELECT archive_path, member_name, line_no, year, month, day, day_of_week, carrier, origin, dest,
       dep_time, dep_delay, arr_delay, flight_date
FROM flights
"""

LOOKUP_DISPLAY_TEXT_SQL = FLIGHTS_CTE + """
, m21 AS (SELECT origin, carrier AS member, avg(dep_delay) AS m FROM flights
          WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL),
m22 AS (SELECT origin, dest AS member, avg(dep_delay) AS m FROM flights
        WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL),
m23 AS (SELECT origin, dest, carrier AS member, avg(arr_delay) AS m FROM flights
        WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
          AND arr_delay IS NOT NULL GROUP BY ALL),
r21 AS (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY m, member) AS rank FROM m21),
r22 AS (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY m, member) AS rank FROM m22),
r23 AS (SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY m, member) AS rank FROM m23)
""" + MORE_REQUESTS_CTE + """
, answers AS (
  SELECT r.request_id, k.rank, k.member, k.m FROM requests r
  JOIN r21 k ON k.origin = r.x AND k.rank <= 10 WHERE r.task = 'q21' AND r.status = 'ok'
  UNION ALL
  SELECT r.request_id, k.rank, k.member, k.m FROM requests r
  JOIN r22 k ON k.origin = r.x AND k.rank <= 10 WHERE r.task = 'q22' AND r.status = 'ok'
  UNION ALL
  SELECT r.request_id, k.rank, k.member, k.m FROM requests r
  JOIN r23 k ON k.origin = r.x AND k.dest = r.y AND k.rank <= 10
  WHERE r.task = 'q23' AND r.status = 'ok'),
asked AS (SELECT * FROM requests WHERE task IN ('q21', 'q22', 'q23'))
SELECT request_id, 1 AS line_no,
       CASE task WHEN 'q21' THEN 'Top Carriers for ' || x
                 WHEN 'q22' THEN 'Top Destinations for ' || x
                 ELSE 'Top Carriers for route ' || x || ' -> ' || y END AS text
FROM asked WHERE request_id IN (SELECT request_id FROM answers)
UNION ALL
SELECT request_id, 1, 'Nothing found' FROM asked
WHERE request_id NOT IN (SELECT request_id FROM answers)
UNION ALL
SELECT request_id, CAST(rank + 1 AS INTEGER),
       split_part(member, '~', 1) || ' ' || CAST(""" + _V.format(x="m") + """ AS VARCHAR)
FROM answers
"""

CARRIER_CANCELLATION_RATE_SQL = FLIGHTS_CTE + """
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE arr_delay IS NULL) AS missing_arrival,
       count(*) FILTER (WHERE arr_delay IS NULL) / count(*) AS missing_share
FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
"""

CARRIER_ROUTE_MONTHLY_DELAY_SQL = FLIGHTS_CTE + """
SELECT carrier, origin, dest, year, month, count(*) AS measured, avg(arr_delay) AS mean_delay
FROM flights
WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND year IS NOT NULL
  AND month IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier, origin, dest, year, month
"""

AIRPORT_DELAY_VS_RECENT_SQL = FLIGHTS_CTE + """
, measured AS (SELECT origin AS airport, flight_date, dep_delay FROM flights
               WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND dep_delay IS NOT NULL),
days AS (SELECT airport, flight_date, count(*) AS measured, avg(dep_delay) AS mean_delay
         FROM measured GROUP BY ALL)
SELECT d.airport, d.flight_date, any_value(d.measured) AS measured, any_value(d.mean_delay) AS mean_delay,
       count(m.dep_delay) AS recent_measured, avg(m.dep_delay) AS recent_mean_delay
FROM days d LEFT JOIN measured m
  ON m.airport = d.airport AND m.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1
GROUP BY d.airport, d.flight_date
"""

CARRIER_SERVICE_PERIODS_SQL = FLIGHTS_CTE + """
, dates AS (SELECT carrier, origin, dest, flight_date, count(*) AS flights FROM flights
            WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
              AND flight_date IS NOT NULL GROUP BY ALL),
firsts AS (SELECT d.carrier, d.origin, d.dest, d.flight_date FROM dates d
           WHERE NOT EXISTS (SELECT 1 FROM dates e WHERE e.carrier = d.carrier AND e.origin = d.origin
                             AND e.dest = d.dest
                             AND e.flight_date BETWEEN d.flight_date - 30 AND d.flight_date - 1)),
placed AS (SELECT d.*, f.flight_date AS first_date FROM dates d ASOF JOIN firsts f
           ON f.carrier = d.carrier AND f.origin = d.origin AND f.dest = d.dest
              AND d.flight_date >= f.flight_date)
SELECT carrier, origin, dest, first_date, max(flight_date) AS last_date, count(*) AS flight_days,
       CAST(sum(flights) AS BIGINT) AS flights
FROM placed GROUP BY carrier, origin, dest, first_date
"""


def all_results_over(flights_cte: str, delay: str, order: str) -> str:
    """The eight results over ``flights``; q32 takes ``delay`` of the row that is greatest in ``order``."""
    return flights_cte + f"""
, m(task, grp, dest, member, v) AS (
  SELECT 'q21', origin, NULL, carrier, avg(dep_delay) FROM flights GROUP BY origin, carrier
  UNION ALL SELECT 'q22', origin, NULL, dest, avg(dep_delay) FROM flights GROUP BY origin, dest
  UNION ALL SELECT 'q23', origin, coalesce(dest, '?'), carrier, avg(arr_delay) FROM flights
            WHERE dest IS NOT NULL GROUP BY origin, dest, carrier),
ranked AS (SELECT *, row_number() OVER (PARTITION BY task, grp, dest ORDER BY v, member) AS r FROM m
           WHERE grp IS NOT NULL AND member IS NOT NULL AND v IS NOT NULL),
slots AS (SELECT origin, dest, flight_date, dep_time, arg_max({delay}, ({order}, {delay})) AS delay
          FROM flights WHERE year = 2008 AND origin IS NOT NULL AND dest IS NOT NULL
            AND flight_date IS NOT NULL AND dep_time IS NOT NULL AND {delay} IS NOT NULL GROUP BY ALL),
one(task, result_key, value) AS (
  SELECT 'q11', airport, count(*) FROM (
    SELECT unnest([origin, dest]) AS airport FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL)
  GROUP BY airport
  UNION ALL SELECT 'q12', carrier, avg(arr_delay) FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
  UNION ALL SELECT 'q13', CAST(day_of_week AS VARCHAR), avg(arr_delay) FROM flights
            WHERE day_of_week IS NOT NULL GROUP BY day_of_week
  UNION ALL SELECT 'q24', origin || '_' || dest, avg(arr_delay) FROM flights
            WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
  UNION ALL SELECT 'q32', origin || '_' || dest || '_' || flight_date || '_' || printf('%04d', dep_time), delay
            FROM slots)
SELECT task, concat_ws('_', grp, dest) AS result_key, CAST(r AS INTEGER) AS rank, member, v AS value
FROM ranked WHERE r <= 10
UNION ALL SELECT task, result_key, 1, NULL, value FROM one WHERE value IS NOT NULL
"""


REFRESH_ALL_RESULTS_SQL = all_results_over(
    ARCHIVE_FLIGHTS_CTE, "floor(arr_delay + 0.5)", "archive_path, member_name, line_no")

# Each landed message once, from the first batch that holds it.
LANDED_FLIGHTS_CTE = FLIGHTS_CTE.replace("FROM flight_text", """FROM (
    SELECT * FROM landed_messages
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY landing_batch) = 1)""").replace(
    "file_name, line_no", "broker_time, kafka_partition, kafka_offset")

STREAM_ALL_RESULTS_SQL = all_results_over(
    LANDED_FLIGHTS_CTE, "coalesce(round_even(dep_delay, 0), 0)", "broker_time, kafka_partition, kafka_offset")

STREAM_DUPLICATE_REPORT_SQL = """
WITH kept AS (SELECT kafka_partition, kafka_offset, min(landing_batch) AS first_batch
              FROM landed_messages GROUP BY ALL),
batches AS (SELECT landing_batch, count(*) AS delivered, max(broker_time) AS newest
            FROM landed_messages GROUP BY landing_batch),
before AS (SELECT *, max(newest) OVER (ORDER BY landing_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS newest_before FROM batches),
late AS (SELECT landing_batch, min(broker_time) AS oldest FROM landed_messages
         JOIN kept USING (kafka_partition, kafka_offset) WHERE first_batch < landing_batch GROUP BY landing_batch),
firsts AS (SELECT first_batch AS landing_batch, count(*) AS n FROM kept GROUP BY first_batch)
SELECT landing_batch, delivered, delivered - coalesce(n, 0) AS dropped,
       CASE WHEN oldest IS NOT NULL THEN
         greatest(CAST(ceil(date_diff('microsecond', oldest, newest_before) / 1000000.0) AS BIGINT), 0) END
         AS needed_delay_s
FROM before LEFT JOIN late USING (landing_batch) LEFT JOIN firsts USING (landing_batch)
"""

# Flights of the files before 2008 and of the topic from then on.
CONTINUED_FLIGHTS_CTE = FLIGHTS_CTE.replace(
    "file_name, line_no", "streamed, broker_time, kafka_partition, kafka_offset, file_name, line_no").replace(
    "FROM flight_text", """FROM (
    SELECT false AS streamed, TIMESTAMP '1970-01-01' AS broker_time, 0 AS kafka_partition, 0 AS kafka_offset,
           file_name, line_no, line FROM flight_text
    UNION ALL
    SELECT true, broker_time, kafka_partition, kafka_offset, '', 0, line FROM landed_messages
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY landing_batch) = 1)""").replace(
    "flights AS (", "every AS (") + """
, flights AS (SELECT * FROM every WHERE (flight_date >= DATE '2008-01-01') = streamed)
"""

CONTINUE_RESULTS_FROM_HISTORY_SQL = all_results_over(
    CONTINUED_FLIGHTS_CTE, "coalesce(round_even(dep_delay, 0), 0)",
    "broker_time, kafka_partition, kafka_offset, file_name, line_no")

STREAM_DISRUPTION_ALERTS_SQL = LANDED_FLIGHTS_CTE.replace("broker_time,", "landing_batch, broker_time,") + """
, so_far AS (
  SELECT origin, flight_date, landing_batch, broker_time, kafka_partition, kafka_offset, count(*) OVER w AS measured,
         sum(CAST(dep_delay AS DECIMAL(18, 6))) OVER w AS total
  FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND dep_delay IS NOT NULL
  WINDOW w AS (PARTITION BY origin, flight_date ORDER BY landing_batch, broker_time, kafka_partition, kafka_offset
               ROWS UNBOUNDED PRECEDING))
SELECT origin AS airport, flight_date, broker_time AS alerted_at, measured,
       CAST(total AS DOUBLE) / measured AS mean_delay
FROM so_far WHERE measured >= 5 AND total >= 30 * measured
QUALIFY row_number() OVER (PARTITION BY origin, flight_date ORDER BY measured) = 1
"""

MONTHLY_DELAY_REVISIONS_SQL = FLIGHTS_CTE + """
, added AS (SELECT carrier, year, month, file_name, count(*) AS added, sum(arr_delay) AS total FROM flights
            WHERE carrier IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL),
so_far AS (SELECT carrier, year, month, file_name, added, CAST(sum(added) OVER w AS BIGINT) AS measured,
                  sum(total) OVER w / sum(added) OVER w AS mean_delay
           FROM added WINDOW w AS (PARTITION BY carrier, year, month ORDER BY file_name))
SELECT *, lag(mean_delay) OVER (PARTITION BY carrier, year, month ORDER BY file_name) AS previous_mean_delay FROM so_far
"""

BEST_CARRIER_BACKTEST_SQL = FLIGHTS_CTE + """
, f AS (SELECT origin, dest, carrier, arr_delay, date_trunc('month', flight_date) AS m FROM flights
        WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
          AND arr_delay IS NOT NULL),
months AS (SELECT origin, dest, m, count(*) AS n, avg(arr_delay) AS mean FROM f GROUP BY ALL),
cells AS (SELECT origin, dest, carrier, m, count(*) AS n, sum(arr_delay) AS total FROM f GROUP BY ALL),
past AS (SELECT o.origin, o.dest, o.m, c.carrier, sum(c.total) / sum(c.n) AS mean
         FROM months o JOIN cells c ON c.origin = o.origin AND c.dest = o.dest AND c.m < o.m GROUP BY ALL),
advice AS (SELECT * FROM past QUALIFY row_number() OVER (PARTITION BY origin, dest, m ORDER BY mean, carrier) = 1)
SELECT origin, dest, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, a.carrier,
       coalesce(c.n, 0) AS carrier_measured, c.total / c.n AS carrier_mean_delay, o.n AS route_measured,
       o.mean AS route_mean_delay
FROM advice a JOIN months o USING (origin, dest, m) LEFT JOIN cells c USING (origin, dest, m, carrier)
"""
