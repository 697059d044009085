"""Reference SQL (DuckDB dialect) for the table operators, used to test them.

Each constant is one self-contained query over the raw tables registered as
views named ``races``, ``results`` and ``result_feed``.  The parsing rules are
restated here independently of the Spark expressions, straight from their
definitions, so a test comparing the two catches a slip in either.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _integer(x: str) -> str:
    t = _trim(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
            rf"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,18))) AS BIGINT) END)")


def _number(x: str) -> str:
    t = _trim(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
            rf"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _date(x: str) -> str:
    p = r"'(\d{4})-(\d{1,2})-(\d{1,2})'"
    return (rf"(CASE WHEN regexp_full_match({x}, {p}) THEN TRY_CAST("
            rf"regexp_extract({x}, {p}, 1) || '-' || lpad(regexp_extract({x}, {p}, 2), 2, '0') "
            rf"|| '-' || lpad(regexp_extract({x}, {p}, 3), 2, '0') AS DATE) END)")


_H24 = r"'(\d{1,2}):(\d{2})(:(\d{2})(\.\d{1,6})?)?Z?'"
_H12 = r"'(\d{1,2}):(\d{2})(:(\d{2}))? (AM|PM)'"


def _time(x: str) -> str:
    h = f"TRY_CAST(regexp_extract({x}, {_H24}, 1) AS INT)"
    m = f"TRY_CAST(regexp_extract({x}, {_H24}, 2) AS INT)"
    s = f"COALESCE(TRY_CAST(regexp_extract({x}, {_H24}, 4) AS INT), 0)"
    h12 = f"TRY_CAST(regexp_extract({x}, {_H12}, 1) AS INT)"
    m12 = f"TRY_CAST(regexp_extract({x}, {_H12}, 2) AS INT)"
    s12 = f"COALESCE(TRY_CAST(regexp_extract({x}, {_H12}, 4) AS INT), 0)"
    pm = f"(regexp_extract({x}, {_H12}, 5) = 'PM')"
    return (f"(CASE WHEN regexp_full_match({x}, {_H24}) AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
            f"THEN printf('%02d:%02d:%02d', {h}, {m}, {s}) "
            f"WHEN regexp_full_match({x}, {_H12}) AND {h12} BETWEEN 1 AND 12 AND {m12} <= 59 "
            f"AND {s12} <= 59 "
            f"THEN printf('%02d:%02d:%02d', {h12} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END, "
            f"{m12}, {s12}) END)")


_LAP = r"'(\d{1,2}):([0-5]\d)\.(\d{1,3})'"


def _lap(x: str) -> str:
    mins = f"TRY_CAST(regexp_extract({x}, {_LAP}, 1) AS INT)"
    secs = f"regexp_extract({x}, {_LAP}, 2)"
    ms = f"TRY_CAST(rpad(regexp_extract({x}, {_LAP}, 3), 3, '0') AS INT)"
    return (f"(CASE WHEN regexp_full_match({x}, {_LAP}) AND {mins} < 24 "
            f"THEN printf('%02d:%s:%02d', {mins}, {secs}, CAST(floor({ms} * 60 / 1000) AS INT)) "
            f"ELSE {_time(x)} END)")


def _lap_specified(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, {_LAP}) "
            f"THEN lpad(regexp_extract({x}, {_LAP}, 1), 2, '0') || ':' || "
            f"regexp_extract({x}, {_LAP}, 2) || '.' || left(regexp_extract({x}, {_LAP}, 3), 1) END)")


def _lap_millis(x: str) -> str:
    mins, secs = (f"TRY_CAST(regexp_extract({x}, {_LAP}, {k}) AS BIGINT)" for k in (1, 2))
    ms = f"TRY_CAST(rpad(regexp_extract({x}, {_LAP}, 3), 3, '0') AS BIGINT)"
    return (f"(CASE WHEN regexp_full_match({x}, {_LAP}) AND {mins} < 24 "
            f"THEN ({mins} * 60 + {secs}) * 1000 + {ms} END)")


_CLEAN_RACES = f"""
clean_races AS (
  SELECT {_integer('raceId')} AS raceId, {_integer('year')} AS year,
         COALESCE({_integer('round')}, -1) AS round,
         CASE WHEN name = 'nan' THEN NULL ELSE name END AS name,
         {_date('date')} AS date, COALESCE({_time('time')}, '00:00:00') AS time
  FROM races
  WHERE {_integer('raceId')} IS NOT NULL AND {_integer('year')} IS NOT NULL
    AND {_date('date')} IS NOT NULL
)"""


def _clean_results(lap) -> str:
    return f"""
clean_results AS (
  SELECT {_integer('resultId')} AS resultId, {_integer('raceId')} AS raceId,
         {_integer('driverId')} AS driverId, {_number('position')} AS position,
         {lap('fastestLapTime')} AS fastestLapTime
  FROM results
  WHERE {_integer('resultId')} IS NOT NULL AND {_integer('raceId')} IS NOT NULL
    AND {_integer('driverId')} IS NOT NULL
)"""


_TIMED = """
timed AS (
  SELECT *, CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) AS date_time FROM clean_races
)"""


def _report(lap) -> str:
    return f"""WITH {_CLEAN_RACES}, {_clean_results(lap)}, {_TIMED},
versions AS (SELECT DISTINCT raceId, name, round, date_time FROM timed),
winners AS (
  SELECT r.raceId, s.driverId FROM clean_races r JOIN clean_results s ON r.raceId = s.raceId
  WHERE s.position = 1
),
laps AS (SELECT raceId, min(fastestLapTime) AS lap FROM clean_results GROUP BY raceId),
report AS (
  SELECT v.raceId, v.name AS race_name, v.round AS race_round, v.date_time AS race_date,
         w.driverId AS race_winning_driverid, l.lap AS race_fastest_lap
  FROM versions v LEFT JOIN winners w ON v.raceId = w.raceId
  LEFT JOIN laps l ON v.raceId = l.raceId
)"""


_REPORT = _report(_lap)

# --- column rules ------------------------------------------------------------

DEFAULT_INTEGER_SQL = f"""
SELECT raceId, year, COALESCE({_integer('round')}, -1) AS round, name, date, time FROM races"""

REQUIRE_INTEGERS_SQL = f"""
SELECT {_integer('resultId')} AS resultId, {_integer('raceId')} AS raceId,
       {_integer('driverId')} AS driverId, position, fastestLapTime
FROM results
WHERE {_integer('resultId')} IS NOT NULL AND {_integer('raceId')} IS NOT NULL
  AND {_integer('driverId')} IS NOT NULL"""

NULLABLE_NUMBER_SQL = f"""
SELECT resultId, raceId, driverId, {_number('position')} AS position, fastestLapTime FROM results"""

NORMALIZE_TEXT_SQL = """
SELECT raceId, year, round, CASE WHEN name = 'nan' THEN NULL ELSE name END AS name, date, time
FROM races"""

REQUIRE_DATE_SQL = f"""
SELECT raceId, year, round, name, {_date('date')} AS date, time FROM races
WHERE {_date('date')} IS NOT NULL"""

NORMALIZE_TIME_SQL = f"""
SELECT raceId, year, round, name, date, COALESCE({_time('time')}, '00:00:00') AS time FROM races"""

NORMALIZE_LAP_SQL = f"""
SELECT resultId, raceId, driverId, position, {_lap('fastestLapTime')} AS fastestLapTime
FROM results"""

NORMALIZE_LAP_SPECIFIED_SQL = f"""
SELECT resultId, raceId, driverId, position, {_lap_specified('fastestLapTime')} AS fastestLapTime
FROM results"""

# --- cleaning ----------------------------------------------------------------

CLEAN_RACES_SQL = f"WITH {_CLEAN_RACES} SELECT * FROM clean_races"

CLEAN_RESULTS_SQL = f"WITH {_clean_results(_lap)} SELECT * FROM clean_results"

REJECTED_RACE_ROWS_SQL = f"""
SELECT *, CASE WHEN {_integer('raceId')} IS NULL THEN 'raceId'
               WHEN {_integer('year')} IS NULL THEN 'year' ELSE 'date' END AS reason
FROM races
WHERE {_integer('raceId')} IS NULL OR {_integer('year')} IS NULL OR {_date('date')} IS NULL"""

REJECTED_RESULT_ROWS_SQL = f"""
SELECT *, CASE WHEN {_integer('resultId')} IS NULL THEN 'resultId'
               WHEN {_integer('raceId')} IS NULL THEN 'raceId' ELSE 'driverId' END AS reason
FROM results
WHERE {_integer('resultId')} IS NULL OR {_integer('raceId')} IS NULL
   OR {_integer('driverId')} IS NULL"""

CLEANING_COUNTS_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)}
SELECT 'races' AS dataset, (SELECT count(*) FROM races) AS rows_in,
       (SELECT count(*) FROM clean_races) AS rows_kept,
       (SELECT count(*) FROM races) - (SELECT count(*) FROM clean_races) AS rows_dropped,
       CAST(NULL AS BIGINT) AS orphan_results
UNION ALL
SELECT 'results', (SELECT count(*) FROM results), (SELECT count(*) FROM clean_results),
       (SELECT count(*) FROM results) - (SELECT count(*) FROM clean_results),
       (SELECT count(*) FROM clean_results s
        WHERE NOT EXISTS (SELECT 1 FROM clean_races r WHERE r.raceId = s.raceId))"""

# --- report steps -------------------------------------------------------------

COMPOSE_TIMESTAMP_SQL = f"WITH {_CLEAN_RACES}, {_TIMED} SELECT * FROM timed"

JOIN_FULL_OUTER_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)}
SELECT COALESCE(r.raceId, s.raceId) AS raceId, r.year, r.round, r.name, r.date, r.time,
       s.resultId, s.driverId, s.position, s.fastestLapTime
FROM clean_races r FULL OUTER JOIN clean_results s ON r.raceId = s.raceId"""

FILTER_WINNERS_SQL = f"SELECT * FROM ({JOIN_FULL_OUTER_SQL}) WHERE position = 1"

DISTINCT_RACES_SQL = f"""WITH {_CLEAN_RACES}, {_TIMED}
SELECT DISTINCT raceId, name, round, date_time FROM timed"""

FASTEST_LAP_SQL = f"""
SELECT raceId, min(fastestLapTime) AS fastest_lap FROM ({JOIN_FULL_OUTER_SQL}) GROUP BY raceId"""

RACE_REPORT_SQL = f"{_REPORT} SELECT * FROM report"

ATTACH_WINNER_SQL = f"""{_REPORT}
SELECT raceId, race_name AS name, race_round AS round, race_date AS date_time,
       race_winning_driverid AS driverId FROM report"""

ATTACH_FASTEST_LAP_SQL = f"""{_REPORT}
SELECT raceId, race_name AS name, race_round AS round, race_date AS date_time,
       race_winning_driverid AS driverId, race_fastest_lap AS fastestLapTime FROM report"""

PROJECT_REPORT_SQL = f"""{_REPORT}
SELECT race_name, race_round, race_date, race_winning_driverid, race_fastest_lap FROM report"""

REPORT_SPECIFIED_STYLE_SQL = f"""{_report(_lap_specified)}
SELECT raceId, race_name, race_round, race_date AS race_datetime,
       race_winning_driverid AS race_winning_driver_id, race_fastest_lap FROM report"""

SPLIT_BY_YEAR_SQL = f"""{_REPORT}
SELECT CAST(year(race_date) AS INT) AS year, * FROM report"""

REPORT_YEARS_SQL = f"""{_REPORT}
SELECT DISTINCT CAST(year(race_date) AS INT) AS year FROM report ORDER BY year"""

def _yearly_files(lap, date: str, winner: str) -> str:
    return f"""{_report(lap)}
SELECT CAST(year(race_date) AS INT) AS year,
       row_number() OVER (PARTITION BY year(race_date) ORDER BY raceId NULLS FIRST,
         race_winning_driverid NULLS FIRST, race_date NULLS FIRST, race_name NULLS FIRST,
         race_round NULLS FIRST) AS ordinal,
       race_name, race_round, strftime(race_date, '%Y-%m-%dT%H:%M:%S.%g') AS {date},
       race_winning_driverid AS {winner}, race_fastest_lap
FROM report"""


WRITE_YEARLY_JSON_SQL = _yearly_files(_lap, "race_date", "race_winning_driverid")
WRITE_YEARLY_JSON_SPECIFIED_SQL = _yearly_files(_lap_specified, "race_datetime", "race_winning_driver_id")

YEARLY_REPORT_SUMMARY_SQL = f"""{_REPORT},
per_race AS (
  SELECT year(race_date) AS year, raceId, count(*) AS n,
         count(*) FILTER (WHERE race_winning_driverid IS NULL) AS nw,
         count(*) FILTER (WHERE race_fastest_lap IS NULL) AS nl
  FROM report GROUP BY ALL
)
SELECT CAST(year AS INT) AS year, sum(n) AS records, count(*) AS races,
       sum(nw) AS null_winner_records, sum(nl) AS null_lap_records,
       count(*) FILTER (WHERE n > 1) AS multi_row_races
FROM per_race GROUP BY year"""

# --- quality reports ------------------------------------------------------------

ORPHAN_RESULTS_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)}
SELECT * FROM clean_results s
WHERE NOT EXISTS (SELECT 1 FROM clean_races r WHERE r.raceId = s.raceId)"""

RACES_WITHOUT_RESULTS_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)}
SELECT raceId, min(date) AS first_date FROM clean_races r
WHERE NOT EXISTS (SELECT 1 FROM clean_results s WHERE s.raceId = r.raceId)
GROUP BY raceId"""

RACES_WITHOUT_WINNER_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)}
SELECT raceId, count(*) AS result_rows, min(position) AS best_position
FROM clean_results
WHERE raceId IN (SELECT raceId FROM clean_races)
GROUP BY raceId
HAVING count(*) FILTER (WHERE position = 1) = 0"""

MULTI_WINNER_RACES_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)}
SELECT raceId, count(*) AS winning_rows, list_sort(list(driverId)) AS drivers
FROM clean_results
WHERE position = 1 AND raceId IN (SELECT raceId FROM clean_races)
GROUP BY raceId HAVING count(*) >= 2"""

DUPLICATE_RACE_IDS_SQL = f"""WITH {_CLEAN_RACES}
SELECT raceId, count(*) AS rows,
       count(DISTINCT (name, round, date, time)) AS versions
FROM clean_races GROUP BY raceId HAVING count(*) >= 2"""

DUPLICATE_RESULT_ROWS_SQL = """
SELECT resultId, raceId, driverId, position, fastestLapTime, count(*) AS copies
FROM results GROUP BY ALL HAVING count(*) >= 2"""

REUSED_RESULT_IDS_SQL = f"""WITH {_clean_results(_lap)}
SELECT resultId, count(*) AS rows,
       count(DISTINCT (raceId, driverId, position, fastestLapTime)) AS versions
FROM clean_results GROUP BY resultId
HAVING count(DISTINCT (raceId, driverId, position, fastestLapTime)) >= 2"""

YEAR_DATE_MISMATCH_SQL = f"""WITH {_CLEAN_RACES}
SELECT raceId, year, date, CAST(year(date) AS INT) AS report_year
FROM clean_races WHERE year <> year(date)"""

JOIN_COVERAGE_COUNTS_SQL = f"""{_REPORT},
joined AS ({JOIN_FULL_OUTER_SQL.replace(f"WITH {_CLEAN_RACES}, {_clean_results(_lap)}", "")}),
per_race AS (SELECT raceId, count(*) AS n FROM report GROUP BY raceId)
SELECT (SELECT count(*) FROM joined) AS joined_rows,
       (SELECT count(*) FROM joined WHERE year IS NOT NULL AND resultId IS NOT NULL)
         AS matched_rows,
       (SELECT count(DISTINCT raceId) FROM clean_races r
        WHERE NOT EXISTS (SELECT 1 FROM clean_results s WHERE s.raceId = r.raceId))
         AS races_without_results,
       (SELECT count(*) FROM clean_results s
        WHERE NOT EXISTS (SELECT 1 FROM clean_races r WHERE r.raceId = s.raceId))
         AS results_without_race,
       (SELECT count(*) FROM report) AS report_rows,
       (SELECT count(*) FROM report WHERE race_winning_driverid IS NULL) AS null_winner_rows,
       (SELECT count(*) FROM report WHERE race_fastest_lap IS NULL) AS null_lap_rows,
       (SELECT count(*) FROM per_race WHERE n > 1) AS multi_row_races"""

# --- live feed ------------------------------------------------------------------

_PASSING = f"""
passing AS (
  SELECT delivery_id, batch_id, arrived_at, source,
         {_integer('resultId')} AS resultId, {_integer('raceId')} AS raceId,
         {_integer('driverId')} AS driverId, {_number('position')} AS position,
         {_lap('fastestLapTime')} AS fastestLapTime
  FROM result_feed
  WHERE {_integer('resultId')} IS NOT NULL AND {_integer('raceId')} IS NOT NULL
    AND {_integer('driverId')} IS NOT NULL
),
current AS (
  SELECT * FROM passing WHERE source <> 'replay'
  QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY delivery_id DESC) = 1
)"""

FEED_CLEAN_STREAM_SQL = f"WITH {_PASSING} SELECT * FROM passing"

FEED_UPSERT_RESULTS_SQL = f"""WITH {_clean_results(_lap)}, {_PASSING}
SELECT s.*, CAST(NULL AS TIMESTAMPTZ) AS updated_at FROM clean_results s
WHERE s.resultId NOT IN (SELECT resultId FROM current)
UNION ALL
SELECT resultId, raceId, driverId, position, fastestLapTime, arrived_at FROM current"""

FEED_DUPLICATE_DELIVERIES_SQL = """
SELECT delivery_id, batch_id, source, first_delivery_id FROM (
  SELECT *, min(delivery_id) OVER (
    PARTITION BY resultId, raceId, driverId, position, fastestLapTime) AS first_delivery_id
  FROM result_feed)
WHERE delivery_id > first_delivery_id"""

LATE_FEED_ROWS_SQL = f"""WITH {_CLEAN_RACES}, {_TIMED}, {_PASSING},
starts AS (SELECT raceId, min(date_time) AS race_start FROM timed GROUP BY raceId)
SELECT p.delivery_id, p.resultId, p.raceId, p.arrived_at, s.race_start,
       CAST(floor((epoch_us(p.arrived_at) - epoch_us(s.race_start)) / 1000000) AS BIGINT)
         AS lateness_seconds
FROM passing p JOIN starts s ON p.raceId = s.raceId
WHERE p.source = 'timing'
  AND epoch_us(p.arrived_at) - epoch_us(s.race_start) > 7 * 24 * 3600 * CAST(1000000 AS BIGINT)"""

MISSING_RESULTS_ALARM_SQL = f"""WITH {_CLEAN_RACES}, {_TIMED}, {_PASSING},
starts AS (SELECT raceId, min(date_time) AS race_start FROM timed GROUP BY raceId),
arrivals AS (SELECT raceId, min(arrived_at) AS first_arrival FROM passing GROUP BY raceId),
deadlines AS (SELECT *, epoch_us(race_start) + 12 * 3600 * CAST(1000000 AS BIGINT) AS deadline
              FROM starts WHERE race_start >= TIMESTAMP '2024-01-01')
SELECT d.raceId, d.race_start, a.first_arrival
FROM deadlines d LEFT JOIN arrivals a ON d.raceId = a.raceId
WHERE d.deadline < (SELECT max(epoch_us(arrived_at)) FROM result_feed)
  AND (a.first_arrival IS NULL OR epoch_us(a.first_arrival) > d.deadline)"""

FEED_REPORT_STREAM_SQL = f"""WITH {_CLEAN_RACES}, {_TIMED}, {_PASSING},
versions AS (SELECT DISTINCT raceId, name, round, date_time FROM timed
             WHERE raceId IN (SELECT raceId FROM current)),
winners AS (
  SELECT r.raceId, s.driverId FROM clean_races r JOIN current s ON r.raceId = s.raceId
  WHERE s.position = 1
),
laps AS (SELECT raceId, min(fastestLapTime) AS lap FROM current GROUP BY raceId)
SELECT v.raceId, v.name AS race_name, v.round AS race_round, v.date_time AS race_date,
       w.driverId AS race_winning_driverid, l.lap AS race_fastest_lap
FROM versions v LEFT JOIN winners w ON v.raceId = w.raceId
LEFT JOIN laps l ON v.raceId = l.raceId"""

FEED_WINNER_CHANGES_SQL = f"""WITH {_PASSING},
first_batch AS (SELECT raceId, min(batch_id) AS first_batch FROM passing GROUP BY raceId),
first_current AS (
  SELECT p.* FROM passing p JOIN first_batch f
    ON p.raceId = f.raceId AND p.batch_id = f.first_batch
  WHERE p.source <> 'replay'
  QUALIFY row_number() OVER (PARTITION BY p.resultId ORDER BY p.delivery_id DESC) = 1
),
initial AS (
  SELECT raceId, list_sort(list(driverId)) AS w FROM first_current WHERE position = 1
  GROUP BY raceId
),
final AS (
  SELECT raceId, list_sort(list(driverId)) AS w FROM current WHERE position = 1 GROUP BY raceId
),
updated AS (
  SELECT raceId, max(arrived_at) AS last_update_at FROM passing WHERE source <> 'replay'
  GROUP BY raceId
)
SELECT COALESCE(i.raceId, f.raceId) AS raceId,
       COALESCE(i.w, CAST([] AS BIGINT[])) AS initial_winners,
       COALESCE(f.w, CAST([] AS BIGINT[])) AS final_winners, u.last_update_at
FROM initial i FULL JOIN final f ON i.raceId = f.raceId
LEFT JOIN updated u ON u.raceId = COALESCE(i.raceId, f.raceId)
WHERE COALESCE(i.w, CAST([] AS BIGINT[])) <> COALESCE(f.w, CAST([] AS BIGINT[]))"""

RACE_FIELD_SUMMARY_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)},
stats AS (
  SELECT raceId, count(*) AS result_rows, count(position) AS classified_rows,
         count(DISTINCT driverId) AS drivers, count(fastestLapTime) AS laps_recorded
  FROM clean_results GROUP BY raceId
)
SELECT r.raceId, COALESCE(s.result_rows, 0) AS result_rows,
       COALESCE(s.classified_rows, 0) AS classified_rows,
       COALESCE(s.result_rows, 0) - COALESCE(s.classified_rows, 0) AS unclassified_rows,
       COALESCE(s.drivers, 0) AS drivers, COALESCE(s.laps_recorded, 0) AS laps_recorded
FROM (SELECT DISTINCT raceId FROM clean_races) r LEFT JOIN stats s ON r.raceId = s.raceId"""

DRIVER_SEASON_WINS_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap_millis)},
years AS (SELECT DISTINCT raceId, year(date) AS year FROM clean_races),
per AS (
  SELECT raceId, driverId, bool_or(position = 1) AS won, min(fastestLapTime) AS lap
  FROM clean_results GROUP BY raceId, driverId
),
best AS (SELECT raceId, min(lap) AS best FROM per GROUP BY raceId)
SELECT y.year, p.driverId,
       count(*) FILTER (WHERE p.won) AS wins,
       count(*) FILTER (WHERE p.lap = b.best) AS fastest_laps
FROM per p JOIN best b ON p.raceId = b.raceId JOIN years y ON p.raceId = y.raceId
WHERE p.won OR p.lap = b.best
GROUP BY y.year, p.driverId"""

DRIVER_LAP_CONSISTENCY_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap_millis)},
years AS (SELECT DISTINCT raceId, year(date) AS year FROM clean_races),
per AS (
  SELECT raceId, driverId,
         min(fastestLapTime) AS lap
  FROM clean_results WHERE fastestLapTime IS NOT NULL GROUP BY raceId, driverId
),
best AS (SELECT raceId, min(lap) AS best FROM per GROUP BY raceId),
gaps AS (
  SELECT y.year, p.driverId, p.lap - b.best AS gap
  FROM per p JOIN best b ON p.raceId = b.raceId JOIN years y ON p.raceId = y.raceId
)
SELECT year, driverId, count(*) AS races_with_lap,
       count(*) FILTER (WHERE gap <= 1000) AS races_within_margin,
       (count(*) FILTER (WHERE gap <= 1000)) / count(*) AS share_within_margin,
       sum(gap) / 1000.0 / count(*) AS mean_gap_seconds
FROM gaps GROUP BY year, driverId"""

FEED_DELIVERY_LATENCY_SQL = f"""WITH {_CLEAN_RACES}, {_TIMED}, {_PASSING},
starts AS (SELECT raceId, min(date_time) AS race_start FROM timed GROUP BY raceId),
per AS (
  SELECT raceId, count(*) AS deliveries, min(arrived_at) AS first_arrival,
         max(arrived_at) AS last_arrival
  FROM passing GROUP BY raceId
)
SELECT p.raceId, s.race_start, p.deliveries, p.first_arrival, p.last_arrival,
       CAST(floor((epoch_us(p.first_arrival) - epoch_us(s.race_start)) / 1000000) AS BIGINT)
         AS first_delay_seconds,
       CAST(floor((epoch_us(p.last_arrival) - epoch_us(s.race_start)) / 1000000) AS BIGINT)
         AS last_delay_seconds
FROM per p JOIN starts s ON p.raceId = s.raceId"""

INCREMENTAL_YEARLY_REFRESH_SQL = f"""WITH {_CLEAN_RACES}, {_clean_results(_lap)}, {_TIMED},
{_PASSING},
merged AS (
  SELECT resultId, raceId, driverId, position, fastestLapTime FROM clean_results s
  WHERE s.resultId NOT IN (SELECT resultId FROM current)
  UNION ALL
  SELECT resultId, raceId, driverId, position, fastestLapTime FROM current
),
versions AS (SELECT DISTINCT raceId, name, round, date_time FROM timed),
winners AS (
  SELECT r.raceId, s.driverId FROM clean_races r JOIN merged s ON r.raceId = s.raceId
  WHERE s.position = 1
),
laps AS (SELECT raceId, min(fastestLapTime) AS lap FROM merged GROUP BY raceId),
report AS (
  SELECT v.raceId, v.name AS race_name, v.round AS race_round, v.date_time AS race_date,
         w.driverId AS race_winning_driverid, l.lap AS race_fastest_lap
  FROM versions v LEFT JOIN winners w ON v.raceId = w.raceId
  LEFT JOIN laps l ON v.raceId = l.raceId
)
SELECT CAST(year(race_date) AS INT) AS year,
       row_number() OVER (PARTITION BY year(race_date) ORDER BY raceId NULLS FIRST,
         race_winning_driverid NULLS FIRST, race_date NULLS FIRST, race_name NULLS FIRST,
         race_round NULLS FIRST) AS ordinal,
       race_name, race_round, strftime(race_date, '%Y-%m-%dT%H:%M:%S.%g') AS race_date,
       race_winning_driverid, race_fastest_lap
FROM report"""

#: Reference SQL by the name of the operator it states.
REFERENCE_SQL = {
    "default_integer": DEFAULT_INTEGER_SQL,
    "require_integers": REQUIRE_INTEGERS_SQL,
    "nullable_number": NULLABLE_NUMBER_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "require_date": REQUIRE_DATE_SQL,
    "normalize_time": NORMALIZE_TIME_SQL,
    "normalize_lap": NORMALIZE_LAP_SQL,
    "normalize_lap_specified": NORMALIZE_LAP_SPECIFIED_SQL,
    "clean_races": CLEAN_RACES_SQL,
    "clean_results": CLEAN_RESULTS_SQL,
    "rejected_race_rows": REJECTED_RACE_ROWS_SQL,
    "rejected_result_rows": REJECTED_RESULT_ROWS_SQL,
    "cleaning_counts": CLEANING_COUNTS_SQL,
    "compose_timestamp": COMPOSE_TIMESTAMP_SQL,
    "join_full_outer": JOIN_FULL_OUTER_SQL,
    "filter_winners": FILTER_WINNERS_SQL,
    "distinct_races": DISTINCT_RACES_SQL,
    "fastest_lap": FASTEST_LAP_SQL,
    "race_report": RACE_REPORT_SQL,
    "attach_winner": ATTACH_WINNER_SQL,
    "attach_fastest_lap": ATTACH_FASTEST_LAP_SQL,
    "project_report": PROJECT_REPORT_SQL,
    "report_specified_style": REPORT_SPECIFIED_STYLE_SQL,
    "split_by_year": SPLIT_BY_YEAR_SQL,
    "report_years": REPORT_YEARS_SQL,
    "write_yearly_json": WRITE_YEARLY_JSON_SQL,
    "write_yearly_json_specified": WRITE_YEARLY_JSON_SPECIFIED_SQL,
    "report_partitioned_write": SPLIT_BY_YEAR_SQL,
    "yearly_report_summary": YEARLY_REPORT_SUMMARY_SQL,
    "orphan_results": ORPHAN_RESULTS_SQL,
    "races_without_results": RACES_WITHOUT_RESULTS_SQL,
    "races_without_winner": RACES_WITHOUT_WINNER_SQL,
    "multi_winner_races": MULTI_WINNER_RACES_SQL,
    "duplicate_race_ids": DUPLICATE_RACE_IDS_SQL,
    "duplicate_result_rows": DUPLICATE_RESULT_ROWS_SQL,
    "reused_result_ids": REUSED_RESULT_IDS_SQL,
    "year_date_mismatch": YEAR_DATE_MISMATCH_SQL,
    "join_coverage_counts": JOIN_COVERAGE_COUNTS_SQL,
    "feed_clean_stream": FEED_CLEAN_STREAM_SQL,
    "feed_upsert_results": FEED_UPSERT_RESULTS_SQL,
    "feed_duplicate_deliveries": FEED_DUPLICATE_DELIVERIES_SQL,
    "late_feed_rows": LATE_FEED_ROWS_SQL,
    "missing_results_alarm": MISSING_RESULTS_ALARM_SQL,
    "feed_report_stream": FEED_REPORT_STREAM_SQL,
    "incremental_yearly_refresh": INCREMENTAL_YEARLY_REFRESH_SQL,
    "feed_winner_changes": FEED_WINNER_CHANGES_SQL,
    "race_field_summary": RACE_FIELD_SUMMARY_SQL,
    "driver_season_wins": DRIVER_SEASON_WINS_SQL,
    "feed_delivery_latency": FEED_DELIVERY_LATENCY_SQL,
    "driver_lap_consistency": DRIVER_LAP_CONSISTENCY_SQL,
}
