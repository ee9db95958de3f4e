"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant reads the landed tables as views named after them (feeds,
fetch_runs, series_payloads, quote_frames, quote_blocks, bar_history) and
states the result of the job of the same name in :mod:`barkeep.jobs`. The
tests run both and compare rows. The SQL is written from the rules, not from
the Spark plans: JSON is parsed with DuckDB's JSON functions and every
ordering is spelled out.
"""

from __future__ import annotations

_ISO = r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?'"
_MONTH_FIRST = r"'(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})'"
_OFFSET = r"'^(.*?)([+-]\d{2}:?\d{2}|Z)?$'"


def _iso(x: str) -> str:
    return f"(regexp_full_match({x}, {_ISO}) AND TRY_CAST({x} AS TIMESTAMP) IS NOT NULL)"


def _ts(x: str, keep_fraction: bool = True) -> str:
    text = x if keep_fraction else f"substr({x}, 1, 19)"
    return f"(CASE WHEN {_iso(x)} THEN TRY_CAST({text} AS TIMESTAMP) END)"


def _mixed(x: str) -> str:
    parts = [f"regexp_extract({x}, {_MONTH_FIRST}, {i})" for i in range(1, 6)]
    month_first = (
        f"TRY_CAST({parts[2]} || '-' || lpad({parts[0]}, 2, '0') || '-' || lpad({parts[1]}, 2, '0') || ' ' "
        f"|| lpad({parts[3]}, 2, '0') || ':' || {parts[4]} || ':00' AS TIMESTAMP)"
    )
    return f"(CASE WHEN {_iso(x)} THEN TRY_CAST({x} AS TIMESTAMP) WHEN regexp_full_match({x}, {_MONTH_FIRST}) THEN {month_first} END)"


def _price(x: str) -> str:
    return f"(CASE WHEN isnan(TRY_CAST({x} AS DOUBLE)) THEN NULL ELSE TRY_CAST({x} AS DOUBLE) END)"


def _nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _bad_price(x: str) -> str:
    return f"({x} IS NULL OR TRY_CAST({x} AS DOUBLE) IS NULL)"


def _wall(ts: str, keep_fraction: bool = True) -> str:
    return _ts(f"regexp_extract({ts}, {_OFFSET}, 1)", keep_fraction)


def _offset_minutes(ts: str) -> str:
    found = f"regexp_extract({ts}, {_OFFSET}, 2)"
    return (
        f"CAST(CASE WHEN {found} = 'Z' THEN 0 WHEN {found} = '' THEN NULL "
        f"ELSE (CASE WHEN substr({found}, 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr({found}, 2, 2) AS INTEGER) * 60 "
        f"+ CAST(right({found}, 2) AS INTEGER)) END AS INTEGER)"
    )


_PRICES_OUT = "Open, High, Low, Close"

# Series responses: status, elements and the per-response failure rules.
_SERIES = f"""
ps AS (
  SELECT p.*, CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
                   WHEN json_type(body, '$.values') IS DISTINCT FROM 'ARRAY' THEN 'no_values'
                   WHEN json_array_length(body, '$.values') = 0 THEN 'empty'
                   ELSE 'accepted' END AS status
  FROM series_payloads p
), psn AS (
  SELECT *, CAST(CASE WHEN status IN ('accepted', 'empty') THEN json_array_length(body, '$.values') ELSE 0 END AS INTEGER) AS n_values
  FROM ps
), arr AS (
  SELECT fetch_seq, run_id, ticker, timeframe, CAST(json_extract(body, '$.values') AS JSON[]) AS a
  FROM ps WHERE status = 'accepted'
), el AS (
  SELECT fetch_seq, run_id, ticker, timeframe, unnest(a) AS e, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos FROM arr
), fl AS (
  SELECT *, e->>'datetime' AS dt, json_exists(e, '$.datetime') AS has_dt,
         e->>'open' AS o, e->>'high' AS h, e->>'low' AS l, e->>'close' AS c
  FROM el
), fb AS (
  SELECT *,
    (NOT has_dt OR (dt IS NOT NULL AND NOT {_iso('dt')}) OR {_bad_price('o')} OR {_bad_price('h')}
       OR {_bad_price('l')} OR {_bad_price('c')}) AS bad_p,
    (dt IS NOT NULL AND NOT {_iso('dt')}) AS bad_a
  FROM fl
), firstbad AS (
  SELECT fetch_seq, min(pos) FILTER (WHERE bad_p) AS fbp, bool_or(bad_a) AS lost FROM fb GROUP BY fetch_seq
), prefix_raw AS (
  SELECT fb.* FROM fb JOIN firstbad USING (fetch_seq) WHERE fbp IS NULL OR pos < fbp
), atomic_raw AS (
  SELECT fb.* FROM fb JOIN firstbad USING (fetch_seq) WHERE NOT lost
), td AS (
  SELECT DISTINCT ticker, instrument FROM feeds WHERE source = 'TwelveData'
), td_routes AS (
  SELECT ticker, timeframe AS rtf, instrument, timeframe AS rtimeframe FROM feeds WHERE source = 'TwelveData'
), yf_routes AS (
  SELECT ticker, timeframe AS rtf, instrument, timeframe AS rtimeframe FROM feeds WHERE source = 'yfinance'
), runs AS (
  SELECT run_id, kind AS run_kind, as_of, series_key_set FROM fetch_runs
)"""


def _series_bars(raw: str, keep_fraction: bool) -> str:
    return (
        f"SELECT r.run_id, runs.run_kind, 'series' AS layout, r.fetch_seq, r.pos, {_ts('r.dt', keep_fraction)} AS DateTime, "
        f"{_price('r.o')} AS Open, {_price('r.h')} AS High, {_price('r.l')} AS Low, {_price('r.c')} AS Close, "
        f"t.instrument AS Instrument, t.rtimeframe AS TimeFrame, 'TwelveData' AS Source "
        f"FROM {raw} r JOIN td_routes t ON r.ticker = t.ticker AND r.timeframe = t.rtf JOIN runs ON r.run_id = runs.run_id"
    )


def _frame_bars(keep_fraction: bool, where: str = "TRUE") -> str:
    return (
        f"SELECT q.run_id, runs.run_kind, 'frame' AS layout, q.fetch_seq, q.pos, {_wall('q.ts', keep_fraction)} AS DateTime, "
        f"{_nan('q.Open')} AS Open, {_nan('q.High')} AS High, {_nan('q.Low')} AS Low, {_nan('q.Close')} AS Close, "
        f"y.instrument AS Instrument, y.rtimeframe AS TimeFrame, 'yfinance' AS Source "
        f"FROM quote_frames q JOIN yf_routes y ON q.ticker = y.ticker AND q.timeframe = y.rtf "
        f"JOIN runs ON q.run_id = runs.run_id WHERE {where}"
    )


def _block_bars(keep_fraction: bool) -> str:
    return (
        f"SELECT b.run_id, runs.run_kind, 'block' AS layout, b.fetch_seq, b.pos, {_wall('b.ts', keep_fraction)} AS DateTime, "
        f"{_nan('b.fields.Open')} AS Open, {_nan('b.fields.High')} AS High, {_nan('b.fields.Low')} AS Low, "
        f"{_nan('b.fields.Close')} AS Close, y.instrument AS Instrument, y.rtimeframe AS TimeFrame, 'yfinance' AS Source "
        f"FROM quote_blocks b JOIN yf_routes y ON b.ticker = y.ticker AND y.rtf = '1h' JOIN runs ON b.run_id = runs.run_id"
    )


_LANDED = f"""{_SERIES},
landed AS (
  {_series_bars('prefix_raw', True)}
  UNION ALL {_frame_bars(True)}
  UNION ALL {_block_bars(True)}
), seed_bars AS (
  SELECT * FROM ({_series_bars('atomic_raw', True)} UNION ALL {_frame_bars(True, "q.timeframe IN ('1h', '1wk')")})
  WHERE run_kind = 'seed' AND Close IS NOT NULL
), hourly_bars AS (
  SELECT * FROM ({_series_bars('prefix_raw', False)} UNION ALL {_frame_bars(False, "q.timeframe = '1h'")})
  WHERE run_kind = 'hourly'
), backfill_bars AS (
  SELECT * FROM ({_series_bars('prefix_raw', True)}
                 UNION ALL SELECT * FROM ({_block_bars(True)}) WHERE Close IS NOT NULL)
  WHERE run_kind = 'backfill'
), by_kind AS (
  SELECT * FROM seed_bars UNION ALL SELECT * FROM hourly_bars UNION ALL SELECT * FROM backfill_bars
), history_mixed AS (
  SELECT row_seq, {_mixed('DateTime')} AS DateTime, Open, High, Low, Close, Instrument, TimeFrame, Source FROM bar_history
), history_whole AS (
  SELECT row_seq, {_ts('DateTime', False)} AS DateTime, Open, High, Low, Close, Instrument, TimeFrame, Source FROM bar_history
), hourly_merge AS (
  SELECT DateTime, Open, High, Low, Close, Instrument, TimeFrame, Source, layer FROM (
    SELECT *, 0 AS layer, row_seq AS s1, 0 AS s2 FROM history_whole
    UNION ALL SELECT row_seq_free.* FROM (SELECT NULL::BIGINT AS row_seq, DateTime, Open, High, Low, Close, Instrument,
        TimeFrame, Source, 1 AS layer, fetch_seq AS s1, pos AS s2 FROM hourly_bars) row_seq_free
  ) u
  WHERE DateTime IS NOT NULL AND Open IS NOT NULL AND Close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Instrument, TimeFrame, DateTime ORDER BY layer DESC, s1 DESC, s2 DESC) = 1
), backfill_merge AS (
  SELECT DateTime, Open, High, Low, Close, Instrument, TimeFrame, Source FROM (
    SELECT *, 0 AS layer, row_seq AS s1, 0 AS s2 FROM history_mixed
    UNION ALL SELECT NULL::BIGINT AS row_seq, DateTime, Open, High, Low, Close, Instrument, TimeFrame, Source,
        1 AS layer, fetch_seq AS s1, pos AS s2 FROM backfill_bars
  ) u
  QUALIFY row_number() OVER (PARTITION BY Instrument, TimeFrame, DateTime ORDER BY layer DESC, s1 DESC, s2 DESC) = 1
), responses AS (
  SELECT fetch_seq, run_id, 'TwelveData' AS Source, ticker, timeframe, landed_at FROM series_payloads
  UNION ALL SELECT fetch_seq, any_value(run_id), 'yfinance', any_value(ticker), any_value(timeframe), any_value(landed_at)
    FROM quote_frames GROUP BY fetch_seq
  UNION ALL SELECT fetch_seq, any_value(run_id), 'yfinance', any_value(ticker), '1h', any_value(landed_at)
    FROM quote_blocks GROUP BY fetch_seq
), counts AS (
  SELECT run_id, Instrument, TimeFrame, Source, count(*) AS bars FROM by_kind GROUP BY ALL
)"""

_BAR = "DateTime, Open, High, Low, Close, Instrument, TimeFrame, Source"

ACCEPT_PAYLOADS = f"WITH {_SERIES} SELECT fetch_seq, run_id, ticker, status, n_values FROM psn"

EXPLODE_SERIES_PAYLOADS = f"WITH {_SERIES} SELECT fetch_seq, pos, run_id, ticker, dt AS datetime, o AS open, h AS high, l AS low, c AS close FROM fl"


def _listed_series(raw: str) -> str:
    return (
        f"WITH {_SERIES} SELECT r.fetch_seq, r.pos, {_ts('r.dt')} AS DateTime, {_price('r.o')} AS Open, "
        f"{_price('r.h')} AS High, {_price('r.l')} AS Low, {_price('r.c')} AS Close, td.instrument AS Instrument, "
        f"'1h' AS TimeFrame, 'TwelveData' AS Source FROM {raw} r JOIN td ON r.ticker = td.ticker"
    )


SERIES_BARS_ATOMIC = _listed_series("atomic_raw")
SERIES_BARS_PREFIX = _listed_series("prefix_raw")

READ_QUOTE_FRAMES = f"WITH {_LANDED} SELECT fetch_seq, pos, {_BAR} FROM landed WHERE layout = 'frame'"
FLATTEN_QUOTE_BLOCKS = f"WITH {_LANDED} SELECT fetch_seq, pos, {_BAR} FROM landed WHERE layout = 'block'"

RESOLVE_SYMBOLS = f"""WITH {_LANDED}
SELECT r.fetch_seq, r.Source, r.ticker, r.timeframe, f.Instrument FROM responses r
JOIN (SELECT DISTINCT source, ticker, instrument AS Instrument FROM feeds) f ON r.Source = f.source AND r.ticker = f.ticker"""

ROUTE_FEEDS = f"""WITH {_LANDED}
SELECT r.fetch_seq, f.feed_id, f.instrument AS Instrument, f.timeframe AS TimeFrame, f.source AS Source FROM responses r
JOIN feeds f ON r.Source = f.source AND r.ticker = f.ticker AND r.timeframe = f.timeframe"""

UNROUTED_TICKERS = f"""WITH {_LANDED}
SELECT r.Source, r.ticker, r.timeframe, count(*) AS responses, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       EXISTS (SELECT 1 FROM feeds f2 WHERE f2.source = r.Source AND f2.ticker = r.ticker) AS listed
FROM responses r
WHERE NOT EXISTS (SELECT 1 FROM feeds f WHERE f.source = r.Source AND f.ticker = r.ticker AND f.timeframe = r.timeframe)
GROUP BY r.Source, r.ticker, r.timeframe"""

LANDED_BARS = f"WITH {_LANDED} SELECT run_id, run_kind, layout, fetch_seq, pos, {_BAR} FROM landed"
DROP_MISSING_CLOSE = LANDED_BARS + " WHERE Close IS NOT NULL"

IMPORT_HISTORY = f"WITH {_LANDED} SELECT row_seq, {_BAR} FROM history_mixed"
DROP_INCOMPLETE_BARS = IMPORT_HISTORY + " WHERE DateTime IS NOT NULL AND Open IS NOT NULL AND Close IS NOT NULL"

CANONICAL_TIMESTAMPS = f"""SELECT row_seq, DateTime AS raw,
  CASE WHEN {_iso('DateTime')} THEN substr(DateTime, 1, 10) || ' ' || substr(DateTime, 12, 8) END AS canonical
FROM bar_history"""

STRIP_TIMEZONE = f"""WITH t AS (SELECT ts FROM quote_frames UNION SELECT ts FROM quote_blocks),
w AS (SELECT ts, {_wall('ts')} AS wall_clock,
  {_offset_minutes('ts')} AS offset_minutes
  FROM t)
SELECT ts, wall_clock, offset_minutes, wall_clock - to_minutes(offset_minutes) AS utc FROM w"""

DEDUPE_KEEP_LAST = f"""WITH {_LANDED}
SELECT Instrument, TimeFrame, DateTime, {_PRICES_OUT}, Source, fetch_seq, run_id FROM landed WHERE DateTime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Instrument, TimeFrame, DateTime ORDER BY fetch_seq DESC, pos DESC) = 1"""

UNION_BARS = f"""WITH {_LANDED}
SELECT 0 AS layer, row_seq, NULL::BIGINT AS run_id, NULL AS run_kind, NULL AS layout, NULL::BIGINT AS fetch_seq,
       NULL::INTEGER AS pos, {_BAR} FROM history_mixed
UNION ALL SELECT 1, NULL, run_id, run_kind, layout, fetch_seq, pos, {_BAR} FROM landed"""

HOURLY_UPSERT = f"WITH {_LANDED} SELECT {_BAR} FROM hourly_merge"
BACKFILL_REPAIR = f"WITH {_LANDED} SELECT {_BAR} FROM backfill_merge"
SEED_HISTORY = f"WITH {_LANDED} SELECT {_BAR} FROM seed_bars WHERE DateTime IS NOT NULL AND Open IS NOT NULL"

FEED_COUNTS = f"WITH {_LANDED} SELECT * FROM counts"

ARCHIVE_SIZE = f"""WITH {_LANDED}
SELECT 'seed_history' AS job, count(*) AS rows FROM seed_bars WHERE DateTime IS NOT NULL AND Open IS NOT NULL
UNION ALL SELECT 'hourly_upsert', count(*) FROM hourly_merge
UNION ALL SELECT 'backfill_repair', count(*) FROM backfill_merge"""

NET_BARS_ADDED = f"""WITH {_LANDED}
SELECT history_rows, delta_rows, result_rows, result_rows - history_rows AS net_added FROM (
  SELECT (SELECT count(*) FROM bar_history) AS history_rows, (SELECT count(*) FROM backfill_bars) AS delta_rows,
         (SELECT count(*) FROM backfill_merge) AS result_rows)"""

LATEST_N_BARS = f"""WITH {_LANDED}
SELECT Instrument, TimeFrame, DateTime, CAST(rank AS INTEGER) AS rank, {_PRICES_OUT}, Source FROM (
  SELECT *, row_number() OVER (PARTITION BY Instrument, TimeFrame ORDER BY DateTime DESC) AS rank FROM hourly_merge)
WHERE rank <= 24"""

LOOKBACK_BARS = f"""WITH {_LANDED}
SELECT {_BAR} FROM hourly_merge
WHERE DateTime > (SELECT max(as_of) FROM fetch_runs) - INTERVAL 7 DAY AND DateTime <= (SELECT max(as_of) FROM fetch_runs)"""

SORT_BARS = f"""WITH {_LANDED}
SELECT row_number() OVER (ORDER BY Instrument, TimeFrame, DateTime NULLS LAST) AS position, {_BAR} FROM backfill_merge"""

EXPORT_HISTORY_CSV = HOURLY_UPSERT
STREAM_UPSERT = HOURLY_UPSERT
STREAM_LANDED_BARS = LANDED_BARS
STREAM_FEED_COUNTS = FEED_COUNTS

STREAM_LATEST_BARS = f"""WITH {_LANDED}
SELECT Instrument, TimeFrame, DateTime, {_PRICES_OUT}, Source FROM hourly_merge
QUALIFY row_number() OVER (PARTITION BY Instrument, TimeFrame ORDER BY DateTime DESC) = 1"""

PAYLOAD_QUARANTINE = f"""WITH {_LANDED}, q AS (
  SELECT psn.*, firstbad.fbp,
    CASE WHEN ticker NOT IN (SELECT ticker FROM td) THEN 'unlisted_ticker'
         WHEN status IN ('unparseable', 'no_values', 'empty') THEN status
         WHEN firstbad.fbp IS NOT NULL THEN 'malformed_bar' END AS reason
  FROM psn LEFT JOIN firstbad USING (fetch_seq))
SELECT fetch_seq, run_id, ticker, reason,
  CAST(CASE WHEN reason = 'malformed_bar' THEN fbp END AS INTEGER) AS first_bad_pos,
  CAST(CASE WHEN reason = 'malformed_bar' THEN n_values - fbp ELSE n_values END AS INTEGER) AS bars_lost
FROM q WHERE reason IS NOT NULL"""
STREAM_PAYLOAD_QUARANTINE = PAYLOAD_QUARANTINE

DUPLICATE_HISTORY_KEYS = f"""WITH {_LANDED}
SELECT Instrument, TimeFrame, DateTime, count(*) AS copies,
  count(DISTINCT (Open, High, Low, Close, Source)) AS versions, max(row_seq) AS last_row_seq
FROM history_mixed WHERE DateTime IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

EMPTY_RUNS = """SELECT run_id, kind, as_of, series_key_set FROM fetch_runs
WHERE run_id NOT IN (SELECT run_id FROM series_payloads UNION SELECT run_id FROM quote_frames UNION SELECT run_id FROM quote_blocks)"""

LATE_ARRIVALS = f"""WITH {_LANDED}, r AS (SELECT responses.*, fr.as_of FROM responses JOIN fetch_runs fr USING (run_id))
SELECT a.fetch_seq, a.run_id, a.ticker, a.as_of, a.landed_at,
  CAST(floor((epoch_us(a.landed_at) - epoch_us(a.as_of)) / 1000000) AS BIGINT) AS lag_seconds
FROM r a WHERE EXISTS (SELECT 1 FROM r b WHERE b.ticker = a.ticker AND b.as_of > a.as_of AND b.landed_at < a.landed_at)"""

DST_KEY_COLLISIONS = f"""WITH t AS (SELECT ticker, timeframe, ts FROM quote_frames UNION ALL SELECT ticker, '1h', ts FROM quote_blocks),
k AS (SELECT DISTINCT ticker, timeframe, {_wall('ts')} AS wall_clock, regexp_extract(ts, {_OFFSET}, 2) AS off FROM t)
SELECT ticker, timeframe, wall_clock, list_sort(list(off)) AS offsets FROM k GROUP BY ALL HAVING count(*) >= 2"""

DAMAGED_BARS_AFTER_BACKFILL = f"""WITH {_LANDED}, before AS (
  SELECT * FROM history_mixed WHERE DateTime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Instrument, TimeFrame, DateTime ORDER BY row_seq DESC) = 1)
SELECT a.Instrument, a.TimeFrame, a.DateTime, a.Open, a.High, a.Low, a.Close, a.Source
FROM backfill_merge a JOIN before b USING (Instrument, TimeFrame, DateTime)
WHERE b.Open IS NOT NULL AND b.Close IS NOT NULL AND (a.Open IS NULL OR a.Close IS NULL)"""

BAR_REVISIONS = f"""WITH {_LANDED}, old AS (
  SELECT * FROM history_whole WHERE DateTime IS NOT NULL AND Open IS NOT NULL AND Close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Instrument, TimeFrame, DateTime ORDER BY row_seq DESC) = 1)
SELECT o.Instrument, o.TimeFrame, o.DateTime, o.Open AS old_open, o.High AS old_high, o.Low AS old_low,
  o.Close AS old_close, o.Source AS old_source, n.Open AS new_open, n.High AS new_high, n.Low AS new_low,
  n.Close AS new_close, n.Source AS new_source, o.Source IS DISTINCT FROM n.Source AS source_changed
FROM old o JOIN hourly_merge n USING (Instrument, TimeFrame, DateTime)
WHERE n.layer = 1 AND (o.Open IS DISTINCT FROM n.Open OR o.High IS DISTINCT FROM n.High OR o.Low IS DISTINCT FROM n.Low
  OR o.Close IS DISTINCT FROM n.Close OR o.Source IS DISTINCT FROM n.Source)"""

INCOMPLETE_BARS_QUARANTINE = f"""WITH {_LANDED}, both_sides AS (
  SELECT 'history' AS origin, row_seq, NULL::BIGINT AS fetch_seq, NULL::INTEGER AS pos, Instrument, TimeFrame,
         {_ts('DateTime', False)} AS DateTime, DateTime AS raw_datetime, Open, Close FROM bar_history
  UNION ALL SELECT 'landed', NULL, fetch_seq, pos, Instrument, TimeFrame, DateTime, NULL, Open, Close FROM landed)
SELECT origin, row_seq, fetch_seq, pos, Instrument, TimeFrame, DateTime, raw_datetime,
  concat_ws(',', CASE WHEN DateTime IS NULL THEN 'DateTime' END, CASE WHEN Open IS NULL THEN 'Open' END,
            CASE WHEN Close IS NULL THEN 'Close' END) AS missing
FROM both_sides WHERE DateTime IS NULL OR Open IS NULL OR Close IS NULL"""

RUN_HEALTH = f"""WITH {_LANDED}, s AS (
  SELECT run_id, count(*) AS series_responses, count(*) FILTER (WHERE status = 'accepted') AS accepted,
    count(*) FILTER (WHERE status = 'no_values') AS no_values, count(*) FILTER (WHERE status = 'empty') AS empty,
    count(*) FILTER (WHERE status = 'unparseable') AS unparseable FROM psn GROUP BY run_id
), f AS (
  SELECT r.run_id, count(*) FILTER (WHERE r.Source = 'yfinance') AS frame_responses,
    count(*) FILTER (WHERE epoch_us(r.landed_at) > epoch_us(fr.as_of) + 3600000000) AS late_responses
  FROM responses r JOIN fetch_runs fr USING (run_id) GROUP BY r.run_id
), b AS (SELECT run_id, sum(bars) AS bars FROM counts GROUP BY run_id)
SELECT fr.run_id, fr.kind, fr.as_of,
  coalesce(s.series_responses, 0) AS series_responses, coalesce(s.accepted, 0) AS accepted,
  coalesce(s.no_values, 0) AS no_values, coalesce(s.empty, 0) AS empty, coalesce(s.unparseable, 0) AS unparseable,
  coalesce(f.frame_responses, 0) AS frame_responses, CAST(coalesce(b.bars, 0) AS BIGINT) AS bars,
  coalesce(f.late_responses, 0) AS late_responses
FROM fetch_runs fr LEFT JOIN s USING (run_id) LEFT JOIN f USING (run_id) LEFT JOIN b USING (run_id)"""

MISSING_FEEDS_PER_RUN = f"""WITH {_LANDED}, active AS (
  SELECT * FROM fetch_runs WHERE run_id IN (SELECT run_id FROM responses)
), expected AS (
  SELECT a.run_id, a.kind, f.feed_id, f.instrument AS Instrument, f.timeframe AS TimeFrame, f.source AS Source, f.ticker
  FROM active a JOIN feeds f ON (a.kind = 'seed' OR f.timeframe = '1h') AND (a.series_key_set OR f.source <> 'TwelveData')
)
SELECT e.run_id, e.kind, e.feed_id, e.Instrument, e.TimeFrame, e.Source,
  CASE WHEN EXISTS (SELECT 1 FROM responses r WHERE r.run_id = e.run_id AND r.ticker = e.ticker) THEN 'no_bars'
       ELSE 'no_response' END AS reason
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.run_id = e.run_id AND c.Instrument = e.Instrument
                  AND c.TimeFrame = e.TimeFrame AND c.Source = e.Source AND c.bars > 0)"""

HOURLY_UPSERT_LATEST_RUN = HOURLY_UPSERT.replace(
    "FROM hourly_bars) row_seq_free",
    "FROM hourly_bars WHERE run_id = (SELECT arg_max(h.run_id, (fr.as_of, h.run_id)) FROM hourly_bars h "
    "JOIN fetch_runs fr ON h.run_id = fr.run_id)) row_seq_free",
)

CLOSE_PANEL = f"""WITH {_LANDED}, offsets AS (
  SELECT 'frame' AS layout, fetch_seq, pos, any_value({_offset_minutes('ts')}) AS minutes FROM quote_frames GROUP BY ALL
  UNION ALL SELECT 'block', fetch_seq, pos, any_value({_offset_minutes('ts')}) FROM quote_blocks GROUP BY ALL
), bars AS (
  SELECT Instrument, DateTime - to_minutes(coalesce(minutes, 0)) AS instant, Close
  FROM landed LEFT JOIN offsets USING (layout, fetch_seq, pos)
  WHERE TimeFrame = '1h' AND DateTime IS NOT NULL AND Open IS NOT NULL AND Close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Instrument, instant ORDER BY fetch_seq DESC, pos DESC) = 1
), hours AS (
  SELECT DISTINCT date_trunc('hour', instant)::TIMESTAMP AS hour_utc FROM bars
), grid AS (
  SELECT Instrument, hour_utc, hour_utc + INTERVAL 1 HOUR AS next_hour
  FROM hours JOIN (SELECT Instrument, date_trunc('hour', min(instant)) AS entry FROM bars GROUP BY Instrument) ON hour_utc >= entry
)
SELECT hour_utc, grid.Instrument, Close, date_diff('hour', date_trunc('hour', instant), hour_utc) AS age_hours
FROM grid ASOF JOIN bars ON grid.Instrument = bars.Instrument AND next_hour > instant"""

#: Not in ALL, because sums of decimals in another order differ in their last digits.
RETURN_CORRELATIONS = f"""WITH closes AS (
  SELECT * FROM ({CLOSE_PANEL}) p WHERE age_hours = 0 AND Close > 0 AND isfinite(Close)
), returns AS (
  SELECT later.Instrument, later.hour_utc, ln(later.Close / earlier.Close) AS change FROM closes later JOIN closes earlier
  ON later.Instrument = earlier.Instrument AND later.hour_utc = earlier.hour_utc + INTERVAL 1 HOUR
)
SELECT a.Instrument AS instrument_a, b.Instrument AS instrument_b, count(*) AS hours,
       CASE WHEN least(max(a.change) - min(a.change), max(b.change) - min(b.change)) >= 1e-12 THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.hour_utc = b.hour_utc AND a.Instrument < b.Instrument GROUP BY ALL HAVING count(*) >= 2"""

OUTAGE_GAPS = f"""WITH {_LANDED}, hours AS (
  SELECT DISTINCT Instrument, date_trunc('hour', DateTime)::TIMESTAMP AS hour FROM hourly_merge WHERE TimeFrame = '1h'
), spans AS (
  SELECT Instrument, min(hour) AS entry, max(hour) AS exit,
         date_diff('day', date_trunc('week', min(hour)), date_trunc('week', max(hour))) / 7 + 1 AS weeks
  FROM hours GROUP BY Instrument
), slots AS (
  SELECT Instrument, dayofweek(hour) AS weekday, hour(hour) AS clock FROM hours JOIN spans USING (Instrument)
  GROUP BY ALL HAVING 10 * count(DISTINCT date_trunc('week', hour)) >= any_value(weeks)
), missing AS (
  SELECT Instrument, hour FROM (SELECT Instrument, unnest(generate_series(entry, exit, INTERVAL 1 HOUR)) AS hour FROM spans) c
  WHERE (Instrument, dayofweek(hour), hour(hour)) IN (SELECT (Instrument, weekday, clock) FROM slots)
    AND (Instrument, hour) NOT IN (SELECT (Instrument, hour) FROM hours)
), placed AS (
  SELECT m.Instrument, m.hour, h.hour AS before FROM missing m ASOF JOIN hours h ON m.Instrument = h.Instrument AND m.hour > h.hour
), repaired AS (
  SELECT DISTINCT Instrument, date_trunc('hour', DateTime)::TIMESTAMP AS hour, 1 AS filled FROM backfill_merge
  WHERE TimeFrame = '1h' AND DateTime IS NOT NULL AND Open IS NOT NULL AND Close IS NOT NULL
)
SELECT Instrument, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS missing_bars, count(filled) AS repaired_bars
FROM placed LEFT JOIN repaired USING (Instrument, hour) GROUP BY Instrument, before"""

ALL: dict[str, str] = {
    "close_panel": CLOSE_PANEL,
    "outage_gaps": OUTAGE_GAPS,
    "accept_payloads": ACCEPT_PAYLOADS,
    "explode_series_payloads": EXPLODE_SERIES_PAYLOADS,
    "series_bars_atomic": SERIES_BARS_ATOMIC,
    "series_bars_prefix": SERIES_BARS_PREFIX,
    "read_quote_frames": READ_QUOTE_FRAMES,
    "flatten_quote_blocks": FLATTEN_QUOTE_BLOCKS,
    "resolve_symbols": RESOLVE_SYMBOLS,
    "route_feeds": ROUTE_FEEDS,
    "unrouted_tickers": UNROUTED_TICKERS,
    "landed_bars": LANDED_BARS,
    "drop_missing_close": DROP_MISSING_CLOSE,
    "import_history": IMPORT_HISTORY,
    "drop_incomplete_bars": DROP_INCOMPLETE_BARS,
    "canonical_timestamps": CANONICAL_TIMESTAMPS,
    "strip_timezone": STRIP_TIMEZONE,
    "dedupe_keep_last": DEDUPE_KEEP_LAST,
    "union_bars": UNION_BARS,
    "hourly_upsert": HOURLY_UPSERT,
    "backfill_repair": BACKFILL_REPAIR,
    "seed_history": SEED_HISTORY,
    "feed_counts": FEED_COUNTS,
    "archive_size": ARCHIVE_SIZE,
    "net_bars_added": NET_BARS_ADDED,
    "latest_n_bars": LATEST_N_BARS,
    "lookback_bars": LOOKBACK_BARS,
    "sort_bars": SORT_BARS,
    "export_history_csv": EXPORT_HISTORY_CSV,
    "payload_quarantine": PAYLOAD_QUARANTINE,
    "duplicate_history_keys": DUPLICATE_HISTORY_KEYS,
    "empty_runs": EMPTY_RUNS,
    "late_arrivals": LATE_ARRIVALS,
    "dst_key_collisions": DST_KEY_COLLISIONS,
    "damaged_bars_after_backfill": DAMAGED_BARS_AFTER_BACKFILL,
    "bar_revisions": BAR_REVISIONS,
    "incomplete_bars_quarantine": INCOMPLETE_BARS_QUARANTINE,
    "run_health": RUN_HEALTH,
    "missing_feeds_per_run": MISSING_FEEDS_PER_RUN,
    "hourly_upsert_latest_run": HOURLY_UPSERT_LATEST_RUN,
    "stream_upsert": STREAM_UPSERT,
    "stream_landed_bars": STREAM_LANDED_BARS,
    "stream_feed_counts": STREAM_FEED_COUNTS,
    "stream_payload_quarantine": STREAM_PAYLOAD_QUARANTINE,
    "stream_latest_bars": STREAM_LATEST_BARS,
}
