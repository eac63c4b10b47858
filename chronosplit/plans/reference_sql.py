"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the race tables registered as views
under their own names.  The statements are written independently of the
Spark operators, straight from the definitions of the results, and the test
suite compares every job with its statement.  They are plain windowed SQL and
make no attempt to scale; the Spark jobs do.
"""

from __future__ import annotations

# Current reading per athlete, race, event and checkpoint.
_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split
                                 ORDER BY ingested_at DESC, reading_id DESC) AS rn
    FROM checkpoint_times) WHERE rn = 1)"""

# Segment times in net-time order.
_SEGMENTS = _CURRENT + """,
seg AS (
  SELECT reading_id, athlete_id, race_id, event_id, split,
         netTime::DOUBLE / 1000 AS net_sec,
         lag(split) OVER w AS prev_split,
         CASE WHEN split = 'Salida' THEN 0.0
              WHEN row_number() OVER w = 1 THEN netTime::DOUBLE / 1000
              ELSE netTime::DOUBLE / 1000 - lag(netTime::DOUBLE / 1000) OVER w END AS time_split_sec
  FROM cur
  WINDOW w AS (PARTITION BY athlete_id, race_id, event_id ORDER BY netTime ASC NULLS LAST, split))"""

SEGMENT_TIMES = "WITH" + _SEGMENTS + """
SELECT reading_id, athlete_id, race_id, event_id, split, net_sec, prev_split, time_split_sec FROM seg"""

NEGATIVE_SEGMENTS = "WITH" + _SEGMENTS + """
SELECT reading_id, athlete_id, race_id, event_id, prev_split, split, net_sec, time_split_sec
FROM seg WHERE time_split_sec < 0"""

INVERTED_READINGS = "WITH" + _CURRENT + """,
course AS (SELECT DISTINCT event_id, split, position FROM course_points),
onc AS (SELECT c.*, p.position FROM cur c JOIN course p USING (event_id, split) WHERE c.netTime IS NOT NULL),
s AS (SELECT athlete_id, race_id, event_id, split,
             lag(split) OVER w AS prev_split,
             (netTime - lag(netTime) OVER w)::DOUBLE / 1000 AS segment_sec
      FROM onc WINDOW w AS (PARTITION BY athlete_id, race_id, event_id ORDER BY position))
SELECT athlete_id, race_id, event_id, prev_split, split, segment_sec FROM s WHERE segment_sec < 0"""

DEDUPE_READINGS = """
WITH v AS (SELECT athlete_id, race_id, event_id, split, count(DISTINCT reading_id) AS versions
           FROM checkpoint_times GROUP BY ALL),
""" + _CURRENT.strip() + """
SELECT c.athlete_id, c.race_id, c.event_id, c.split, c.reading_id, c.netTime, c.ingested_at, v.versions
FROM cur c JOIN v USING (athlete_id, race_id, event_id, split)"""

LATE_READINGS = """
WITH d AS (SELECT DISTINCT reading_id, race_id, rawTime, ingested_at FROM checkpoint_times),
x AS (SELECT race_id, reading_id, epoch_us(ingested_at) - epoch_us(rawTime) AS delay_us FROM d)
SELECT race_id, count(*) AS readings,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_readings,
       max(delay_us)::DOUBLE / 1e6 AS max_delay_sec
FROM x GROUP BY race_id"""

_AUDIT_PAIR = """
SELECT '{a}' AS left_col, '{b}' AS right_col, '{kind}' AS kind,
       count(*) FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL) AS rows_compared,
       coalesce(bool_and("{a}" = "{b}") FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL), true)
         AS all_equal,
       avg({diff}) FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL) AS mean_abs_diff
FROM checkpoint_times"""

AUDIT_REDUNDANT_COLUMNS = "\nUNION ALL".join(
    [_AUDIT_PAIR.format(a=a, b=b, kind="numeric", diff=f'abs("{a}"::DOUBLE - "{b}"::DOUBLE)')
     for a, b in (("netTime", "time"), ("originalTime", "raw_times_official"),
                  ("originalTime", "raw_times_real"), ("raw_backupOffset", "offset"),
                  ("raw_times_official", "raw_times_real"))]
    + [_AUDIT_PAIR.format(a=a, b=b, kind="datetime",
                          diff=f'abs(epoch_us("{a}") - epoch_us("{b}"))::DOUBLE / 1e6')
       for a, b in (("rawTime", "raw_rawTime"), ("raw_originalTime", "raw_times_rawTime"),
                    ("raw_times_rawTime", "raw_rawTime"))])

QUARANTINE_READINGS = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) rn FROM checkpoint_times) WHERE rn = 1),
course AS (SELECT DISTINCT event_id, split FROM course_points),
parts AS (SELECT DISTINCT athlete_id, race_id, event_id FROM participations),
r AS (
  SELECT d.reading_id, 'unknown_split' AS reason FROM d
   WHERE NOT EXISTS (SELECT 1 FROM course c WHERE c.event_id = d.event_id AND c.split = d.split)
  UNION ALL SELECT reading_id, 'null_net_time' FROM d WHERE netTime IS NULL
  UNION ALL SELECT reading_id, 'negative_net_time' FROM d WHERE netTime < 0
  UNION ALL SELECT d.reading_id, 'no_participation' FROM d
   WHERE NOT EXISTS (SELECT 1 FROM parts p WHERE p.athlete_id = d.athlete_id
                     AND p.race_id = d.race_id AND p.event_id = d.event_id))
SELECT reading_id, reason FROM r"""

_EVENT_STD = """
ev AS (
  SELECT event_id, race_id, event_name,
         CASE WHEN n IN ('media maraton', 'mitja marato', '21k', 'half marathon') THEN 'media'
              WHEN n IN ('maraton', 'marato', '42k', 'marathon') THEN 'maraton' END AS event_std
  FROM (SELECT *, regexp_replace(trim(strip_accents(lower(trim(event_name)))), '\\s+', ' ', 'g') AS n
        FROM race_events))"""

STANDARDIZE_EVENT = "WITH" + _EVENT_STD + "\nSELECT event_id, race_id, event_name, event_std FROM ev"

_COMPLETENESS = """
parts AS (SELECT DISTINCT athlete_id, race_id, event_id FROM participations),
course AS (SELECT DISTINCT event_id, split, position FROM course_points),
present AS (SELECT DISTINCT athlete_id, race_id, event_id, split FROM checkpoint_times),
flags AS (
  SELECT p.athlete_id, p.race_id, p.event_id, c.position, (pr.split IS NULL) AS miss
  FROM parts p JOIN course c USING (event_id)
  LEFT JOIN present pr ON pr.athlete_id = p.athlete_id AND pr.race_id = p.race_id
                      AND pr.event_id = p.event_id AND pr.split = c.split),
islands AS (
  SELECT athlete_id, race_id, event_id,
         position - row_number() OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY position) AS g
  FROM flags WHERE miss),
runs AS (SELECT athlete_id, race_id, event_id, max(n) AS longest
         FROM (SELECT athlete_id, race_id, event_id, g, count(*) AS n FROM islands GROUP BY ALL)
         GROUP BY ALL),
comp AS (
  SELECT p.athlete_id, p.race_id, p.event_id,
         count(f.position)::INT AS course_points,
         (count(*) FILTER (WHERE f.miss))::INT AS splits_missing,
         coalesce(max(r.longest), 0)::INT AS max_consecutive_missing
  FROM parts p
  LEFT JOIN flags f USING (athlete_id, race_id, event_id)
  LEFT JOIN runs r USING (athlete_id, race_id, event_id)
  GROUP BY p.athlete_id, p.race_id, p.event_id)"""

SPLIT_COMPLETENESS = "WITH" + _COMPLETENESS + "\nSELECT * FROM comp"

_COMPLETE = _COMPLETENESS + "," + _EVENT_STD + """,
complete AS (
  SELECT c.athlete_id, c.race_id, c.event_id, e.event_std
  FROM comp c JOIN ev e USING (event_id)
  WHERE c.splits_missing = 0 AND c.max_consecutive_missing = 0 AND c.course_points > 0
    AND e.event_std IN ('media', 'maraton'))"""

COMPLETE_PARTICIPATIONS = "WITH" + _COMPLETE + "\nSELECT * FROM complete"

_COHORT = _COMPLETE + "," + _SEGMENTS + """,
cohort AS (
  SELECT s.athlete_id, s.race_id, s.event_id, c.event_std, s.split, s.time_split_sec
  FROM seg s JOIN complete c USING (athlete_id, race_id, event_id)
  WHERE s.split <> 'Salida' AND s.time_split_sec IS NOT NULL)"""

COHORT_SEGMENT_ROWS = "WITH" + _COHORT + "\nSELECT * FROM cohort"

_MATRIX = _COHORT + """,
mx AS (
  SELECT athlete_id, race_id, event_id,
         max(time_split_sec) FILTER (WHERE split = '5K') AS "5K",
         max(time_split_sec) FILTER (WHERE split = '10K') AS "10K",
         max(time_split_sec) FILTER (WHERE split = '15K') AS "15K",
         max(time_split_sec) FILTER (WHERE split = '20K') AS "20K",
         max(time_split_sec) FILTER (WHERE split = 'Meta') AS "Meta"
  FROM cohort
  GROUP BY athlete_id, race_id, event_id)"""

SPLIT_MATRIX = "WITH" + _MATRIX + "\nSELECT * FROM mx"

MATRIX_MISSING_SUMMARY = "WITH" + _COHORT + """,
pp AS (SELECT race_id, athlete_id, event_id, count(DISTINCT split) AS k FROM cohort GROUP BY ALL),
rc AS (SELECT race_id, count(DISTINCT split) AS n_columns FROM cohort GROUP BY ALL)
SELECT race_id, count(*) AS n_rows, any_value(n_columns)::INT AS n_columns,
       count(*) FILTER (WHERE k < n_columns) AS rows_with_null
FROM pp JOIN rc USING (race_id) GROUP BY race_id"""

_SPLITS = ("5K", "10K", "15K", "20K", "Meta")

_STATS = _MATRIX + """,
long AS (UNPIVOT mx ON "5K", "10K", "15K", "20K", "Meta" INTO NAME split VALUE x),
races AS (SELECT DISTINCT race_id FROM mx),
names AS (SELECT unnest(['5K', '10K', '15K', '20K', 'Meta']) AS split),
st AS (
  SELECT r.race_id, n.split, count(l.x) AS n, avg(l.x) AS mean,
         CASE WHEN stddev_pop(l.x) = 0 THEN 1.0 ELSE stddev_pop(l.x) END AS scale
  FROM races r CROSS JOIN names n
  LEFT JOIN long l ON l.race_id = r.race_id AND l.split = n.split
  GROUP BY r.race_id, n.split)"""

SCALER_STATS = "WITH" + _STATS + "\nSELECT race_id, split, n, mean, scale FROM st"

_Z = _STATS + ",\nz AS (SELECT mx.athlete_id, mx.race_id, mx.event_id, " + ", ".join(
    f'(mx."{s}" - s{i}.mean) / s{i}.scale AS "{s}"' for i, s in enumerate(_SPLITS)) + \
    "\n  FROM mx " + " ".join(
    f"JOIN st s{i} ON s{i}.race_id = mx.race_id AND s{i}.split = '{s}'"
    for i, s in enumerate(_SPLITS)) + ")"

STANDARDIZE_SPLITS = "WITH" + _Z + "\nSELECT * FROM z"

_MASK = _Z + """,
cand AS (SELECT * FROM z WHERE "5K" IS NOT NULL AND "10K" IS NOT NULL AND "15K" IS NOT NULL
                              AND "20K" IS NOT NULL AND "Meta" IS NOT NULL),
quota AS (SELECT race_id, least(count(*), greatest({min_rows}, floor(count(*) * 0.05)))::BIGINT AS m
          FROM cand GROUP BY race_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY
                  md5('42|' || athlete_id || '|' || race_id || '|' || event_id)) AS rk FROM cand),
hidden AS (
  SELECT r.athlete_id, r.race_id, r.event_id,
         (['5K', '10K', '15K', '20K', 'Meta'])[1 + (('0x' || substr(md5('42|c|' || r.athlete_id || '|'
              || r.race_id || '|' || r.event_id), 1, 8))::UBIGINT % 5)::INT] AS split
  FROM ranked r JOIN quota q USING (race_id) WHERE r.rk <= q.m),
masked AS (
  SELECT c.athlete_id, c.race_id, c.event_id, """ + ", ".join(
    f"""CASE WHEN h.split = '{s}' THEN NULL ELSE c."{s}" END AS "{s}\"""" for s in _SPLITS) + """
  FROM cand c LEFT JOIN hidden h USING (athlete_id, race_id, event_id))"""

MASK_SPLIT_CELLS = "WITH" + _MASK.format(min_rows=1) + "\nSELECT * FROM hidden"

_VALUE_AT = "CASE c.split " + " ".join(f"""WHEN '{s}' THEN {{t}}."{s}\"""" for s in _SPLITS) + " END"

# Neighbour pairs of the cells in @CELLS@ among the rows of @MATRIX@ (same race,
# other participation, value present at the cell's checkpoint), their ranks and the
# per-race checkpoint means used when a cell has no donor.
_PAIRS = """,
pairs AS (
  SELECT c.athlete_id, c.race_id, c.event_id, c.split,
         d.athlete_id AS donor_athlete_id, d.event_id AS donor_event_id,
         """ + _VALUE_AT.format(t="d") + """ AS v,
         """ + " + ".join(
    f"""(CASE WHEN r."{s}" IS NOT NULL AND d."{s}" IS NOT NULL THEN 1 ELSE 0 END)""" for s in _SPLITS) + """ AS cnt,
         """ + " + ".join(
    f"""coalesce((r."{s}" - d."{s}") * (r."{s}" - d."{s}"), 0.0)""" for s in _SPLITS) + """ AS sq
  FROM @CELLS@ c
  JOIN @MATRIX@ r USING (athlete_id, race_id, event_id)
  JOIN @MATRIX@ d ON d.race_id = c.race_id
               AND NOT (d.athlete_id = c.athlete_id AND d.event_id = c.event_id)),
scored AS (SELECT *, 5.0 / cnt * sq AS d2 FROM pairs WHERE v IS NOT NULL AND cnt > 0),
nb AS (SELECT *, sqrt(d2) AS distance,
              row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split
                                 ORDER BY round(d2, 9), donor_athlete_id, race_id, donor_event_id) AS rank
       FROM scored),
fallback AS (UNPIVOT (SELECT race_id, avg("5K") AS "5K", avg("10K") AS "10K", avg("15K") AS "15K",
                             avg("20K") AS "20K", avg("Meta") AS "Meta" FROM @MATRIX@ GROUP BY race_id)
             ON "5K", "10K", "15K", "20K", "Meta" INTO NAME split VALUE fallback_z)"""

_NEIGHBOURS = _MASK + _PAIRS.replace("@CELLS@", "hidden").replace("@MATRIX@", "masked")

NEAREST_DONORS = "WITH" + _NEIGHBOURS.format(min_rows=1) + """
SELECT athlete_id, race_id, event_id, split, rank::INT AS rank, donor_athlete_id, donor_event_id, distance
FROM nb WHERE rank <= 15"""

_IMPUTE = _NEIGHBOURS + """,
grid AS (SELECT * FROM (VALUES {settings}) g(k, weights)),
est AS (
  SELECT n.athlete_id, n.race_id, n.event_id, n.split, g.k, g.weights,
         CASE WHEN g.weights = 'uniform' THEN avg(n.v)
              WHEN max(CASE WHEN n.distance = 0 THEN 1 ELSE 0 END) = 1
                THEN avg(CASE WHEN n.distance = 0 THEN n.v END)
              ELSE sum(n.v / n.distance) / sum(1.0 / n.distance) END AS imputed_z
  FROM nb n JOIN grid g ON n.rank <= g.k
  GROUP BY n.athlete_id, n.race_id, n.event_id, n.split, g.k, g.weights),
imp AS (
  SELECT h.athlete_id, h.race_id, h.event_id, h.split, g.k, g.weights,
         coalesce(e.imputed_z, f.fallback_z) AS imputed_z
  FROM hidden h CROSS JOIN grid g
  LEFT JOIN est e ON e.athlete_id = h.athlete_id AND e.race_id = h.race_id AND e.event_id = h.event_id
                 AND e.split = h.split AND e.k = g.k AND e.weights = g.weights
  LEFT JOIN fallback f ON f.race_id = h.race_id AND f.split = h.split),
ev_cells AS (
  SELECT i.*, i.imputed_z * s.scale + s.mean AS imputed_sec,
         """ + _VALUE_AT.replace("c.split", "i.split").format(t="x") + """ AS true_sec,
         """ + _VALUE_AT.replace("c.split", "i.split").format(t="zz") + """ AS true_z
  FROM imp i
  JOIN st s ON s.race_id = i.race_id AND s.split = i.split
  JOIN mx x ON x.athlete_id = i.athlete_id AND x.race_id = i.race_id AND x.event_id = i.event_id
  JOIN z zz ON zz.athlete_id = i.athlete_id AND zz.race_id = i.race_id AND zz.event_id = i.event_id),
evals AS (SELECT *, abs(true_sec - imputed_sec) AS abs_error_sec, abs(true_z - imputed_z) AS abs_error_scaled
          FROM ev_cells)"""


def _impute(settings: str, min_rows: int = 1) -> str:
    return "WITH" + _IMPUTE.format(min_rows=min_rows, settings=settings)


KNN_IMPUTE_UNIFORM = _impute("(5, 'uniform')") + """
SELECT athlete_id, race_id, event_id, split, imputed_z, imputed_sec FROM evals"""

KNN_IMPUTE_DISTANCE = _impute("(5, 'distance')") + """
SELECT athlete_id, race_id, event_id, split, imputed_z, imputed_sec FROM evals"""

KNN_MASKED_EVALUATION = _impute("(5, 'distance')") + """
SELECT athlete_id, race_id, event_id, split, true_sec, imputed_sec, abs_error_sec, abs_error_scaled
FROM evals"""

IMPUTATION_ERROR_BY_SPLIT = _impute("(5, 'distance')") + """,
rs AS (SELECT DISTINCT race_id FROM evals)
SELECT r.race_id, n.split, count(e.split) AS n_masked, avg(e.abs_error_sec) AS mae_seconds
FROM rs r CROSS JOIN names n
LEFT JOIN evals e ON e.race_id = r.race_id AND e.split = n.split
GROUP BY r.race_id, n.split"""

WORST_IMPUTATION_ERRORS = _impute("(5, 'distance')") + """
SELECT * FROM (
  SELECT athlete_id, race_id, event_id, split,
         row_number() OVER (PARTITION BY race_id, split ORDER BY abs_error_sec DESC, athlete_id, event_id)::INT AS rank,
         abs_error_sec
  FROM evals) WHERE rank <= 5"""

IMPUTATION_EXAMPLES = _impute("(5, 'distance')") + """
SELECT athlete_id, race_id, event_id, split, true_sec, imputed_sec,
       to_microseconds(round(true_sec * 1e6)::BIGINT) AS true_duration,
       to_microseconds(round(imputed_sec * 1e6)::BIGINT) AS imputed_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id, split ORDER BY
            md5('42|e|' || split || '|' || athlete_id || '|' || race_id || '|' || event_id)) AS rk
  FROM evals) WHERE rk <= 5"""

IMPUTATION_PLOT_POINTS = _impute("(5, 'distance')") + """,
pts AS (SELECT race_id, 'point' AS kind, split, athlete_id, event_id, true_sec / 60 AS x, imputed_sec / 60 AS y
        FROM evals),
top AS (SELECT race_id, greatest(max(x), max(y)) AS m FROM pts GROUP BY race_id)
SELECT * FROM pts
UNION ALL SELECT race_id, 'line', NULL, NULL, NULL, 0.0, 0.0 FROM top
UNION ALL SELECT race_id, 'line', NULL, NULL, NULL, m, m FROM top"""

_GRID = ", ".join(f"({k}, '{w}')" for k in (3, 5, 7, 10, 15) for w in ("uniform", "distance"))

_GRID_SCORES = """,
scores AS (SELECT race_id, k, weights, avg(abs_error_sec) AS mae_seconds FROM evals GROUP BY ALL),
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY round(mae_seconds, 6), k,
                               CASE WHEN weights = 'uniform' THEN 0 ELSE 1 END) AS b FROM scores)
  WHERE b = 1)"""

KNN_GRID_TUNING = _impute(_GRID) + _GRID_SCORES + """
SELECT s.race_id, s.k::INT AS k, s.weights, s.mae_seconds,
       (s.k = b.k AND s.weights = b.weights) AS is_best
FROM scores s JOIN best b USING (race_id)"""

KNN_IMPUTE_FIXED_RUN = "WITH" + _IMPUTE.format(min_rows=0, settings="(5, 'distance')") + """,
rs AS (SELECT DISTINCT race_id FROM evals),
names2 AS (SELECT unnest(['5K', '10K', '15K', '20K', 'Meta', 'ALL']) AS split)
SELECT r.race_id, n.split,
       count(e.split) AS n_masked, avg(e.abs_error_sec) AS mae_seconds,
       avg(e.abs_error_scaled) AS mae_scaled
FROM rs r CROSS JOIN names2 n
LEFT JOIN evals e ON e.race_id = r.race_id AND (e.split = n.split OR n.split = 'ALL')
GROUP BY r.race_id, n.split"""

KNN_IMPUTE_TUNED_ALL_RACES = _impute(_GRID) + _GRID_SCORES + """,
rows_per_race AS (SELECT race_id, count(*) AS n_rows FROM cand GROUP BY race_id)
SELECT b.race_id, r.n_rows, count(*) AS n_masked, b.k::INT AS best_k, b.weights AS best_weights,
       avg(e.abs_error_sec) AS mae_seconds
FROM best b JOIN rows_per_race r USING (race_id)
JOIN evals e ON e.race_id = b.race_id AND e.k = b.k AND e.weights = b.weights
GROUP BY b.race_id, r.n_rows, b.k, b.weights"""

# ---- athletes, participations and results ---------------------------------

_LATEST_ATHLETE = """
la AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY updated_at DESC) AS rn FROM athletes)
  WHERE rn = 1)"""

ATHLETE_MASTER_DEDUP = "WITH" + _LATEST_ATHLETE + """,
v AS (SELECT athlete_id, count(DISTINCT updated_at) AS versions FROM athletes GROUP BY athlete_id)
SELECT la.athlete_id, name, surname, birthdate, gender, nationality, club, updated_at, versions
FROM la JOIN v USING (athlete_id)"""

_LATEST_PART = """
lp AS (SELECT athlete_id, race_id, event_id, status, updated_at, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY updated_at DESC, status) AS rn,
         count(*) OVER (PARTITION BY athlete_id, race_id, event_id) AS rows
  FROM participations) WHERE rn = 1)"""

PARTICIPATION_LATEST_STATUS = "WITH" + _LATEST_PART + "\nSELECT * FROM lp"

_RACE_INSTANT = """
ri AS (SELECT race_id, min(rawTime) AS race_instant FROM checkpoint_times
       WHERE rawTime IS NOT NULL GROUP BY race_id)"""

RACE_START_INSTANTS = "WITH" + _RACE_INSTANT + "\nSELECT * FROM ri"

_AGES = _LATEST_ATHLETE + "," + _RACE_INSTANT + """,
pk AS (SELECT DISTINCT athlete_id, race_id, event_id FROM participations),
bd AS (SELECT athlete_id,
              CASE WHEN regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(birthdate, '%Y-%m-%d') END AS birth FROM la),
ages AS (
  SELECT pk.athlete_id, pk.race_id, pk.event_id,
         (epoch_us(ri.race_instant) - epoch_us(bd.birth))::DOUBLE / 1e6 / 31557600 AS age_at_race
  FROM pk LEFT JOIN bd USING (athlete_id) LEFT JOIN ri USING (race_id))"""

ATHLETE_AGE_AT_RACE = "WITH" + _AGES + "\nSELECT * FROM ages"

_FINISH = _CURRENT + "," + _LATEST_PART + """,
fin AS (SELECT athlete_id, race_id, event_id, netTime::DOUBLE / 1000 AS finish_sec
        FROM cur WHERE split = 'Meta')"""

FINISH_RESULTS = "WITH" + _FINISH + """,
f AS (SELECT lp.race_id, lp.event_id, lp.athlete_id, fin.finish_sec
      FROM lp JOIN fin USING (athlete_id, race_id, event_id)
      WHERE lp.status = 'finished' AND fin.finish_sec IS NOT NULL)
SELECT race_id, event_id, athlete_id, finish_sec,
       rank() OVER (PARTITION BY event_id ORDER BY finish_sec)::INT AS place
FROM f"""

ATHLETE_RACE_HISTORY = "WITH" + _FINISH + """,
h AS (SELECT lp.athlete_id, lp.race_id, lp.event_id, r.race_date, lp.status, fin.finish_sec
      FROM lp JOIN (SELECT DISTINCT athlete_id FROM athletes) k USING (athlete_id)
      LEFT JOIN races r USING (race_id)
      LEFT JOIN fin USING (athlete_id, race_id, event_id))
SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY race_date, race_id, event_id)::INT AS nth
FROM h"""

CHECKPOINT_PASS_COUNTS = """
WITH st AS (SELECT event_id, count(*) AS starters
            FROM (SELECT DISTINCT event_id, athlete_id, race_id FROM checkpoint_times) GROUP BY event_id),
ps AS (SELECT event_id, split, count(*) AS passes
       FROM (SELECT DISTINCT event_id, split, athlete_id FROM checkpoint_times) GROUP BY ALL),
c AS (SELECT DISTINCT race_id, event_id, split, position FROM course_points)
SELECT c.race_id, c.event_id, c.split, c.position, st.starters, coalesce(ps.passes, 0) AS passes,
       coalesce(ps.passes, 0)::DOUBLE / st.starters AS pass_rate
FROM c JOIN st USING (event_id) LEFT JOIN ps USING (event_id, split)"""

_SPEED = "CASE WHEN {secs} IS NULL OR {secs} = 0 THEN NULL ELSE ({km}) / ({secs} / 3600.0) END"

SPLIT_VELOCITY_FEATURES = "WITH" + _MATRIX + "," + _AGES + """,
dist AS (SELECT event_id, """ + ", ".join(
    f"max(distance) FILTER (WHERE split = '{s}') AS d{i}" for i, s in enumerate(_SPLITS)) + """
         FROM (SELECT DISTINCT event_id, split, distance FROM course_points) GROUP BY event_id),
v AS (
  SELECT mx.athlete_id, mx.race_id, mx.event_id, ages.age_at_race, """ + ", ".join(
    _SPEED.format(secs=f'mx."{s}"', km=km) + f' AS "{s}_vel_kmh"'
    for s, km in zip(_SPLITS, ("5.0", "10.0", "15.0", "20.0", "42.195"))) + ", " + ", ".join(
    _SPEED.format(secs=f'mx."{s}"', km=(f"d{i} / 1000.0" if i == 0 else f"(d{i} - d{i - 1}) / 1000.0"))
    + f" AS g{i}" for i, s in enumerate(_SPLITS)) + """
  FROM mx LEFT JOIN ages USING (athlete_id, race_id, event_id) LEFT JOIN dist USING (event_id))
SELECT athlete_id, race_id, event_id, age_at_race, "5K_vel_kmh", "10K_vel_kmh", "15K_vel_kmh",
       "20K_vel_kmh", "Meta_vel_kmh",
       list_aggregate(list_filter(["5K_vel_kmh", "10K_vel_kmh", "15K_vel_kmh", "20K_vel_kmh", "Meta_vel_kmh"],
                                  lambda x: x IS NOT NULL), 'stddev_samp') AS split_consistency_std,
       list_aggregate(list_filter([g0, g1, g2, g3, g4], lambda x: x IS NOT NULL), 'stddev_samp')
         AS consistency_segment_std
FROM v"""

# ---- documents -------------------------------------------------------------

_ISSUES = """
docs AS (SELECT file_name, element_no, body::JSON AS j FROM issue_docs WHERE json_valid(body)),
items AS (
  SELECT file_name, element_no, 0 AS item_no, j AS item FROM docs WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT file_name, element_no, i AS item_no, json_extract(j, '$[' || i || ']') AS item
  FROM (SELECT *, unnest(range(json_array_length(j)::BIGINT)) AS i FROM docs WHERE json_type(j) = 'ARRAY')),
issues AS (
  SELECT split_part(file_name, '.', 1) AS race_key, file_name, element_no, item_no::INT AS item_no,
         json_extract_string(item, '$.id') AS issue_id,
         json_extract_string(item, '$.type') AS type,
         CASE WHEN json_type(json_extract(item, '$.time')) = 'VARCHAR'
              THEN try_cast(json_extract_string(item, '$.time') AS TIMESTAMPTZ) END AS issue_time,
         json_extract_string(item, '$.athlete_id') AS athlete_id,
         json_extract_string(item, '$.collection') AS collection,
         item
  FROM items WHERE json_type(item) = 'OBJECT')"""

_CORRECTIONS = _ISSUES + """,
evs AS (
  SELECT iss.*, json_extract(item, '$.data.events[' || e || ']') AS evt
  FROM (SELECT *, unnest(range(json_array_length(json_extract(item, '$.data.events'))::BIGINT)) AS e
        FROM issues WHERE json_type(json_extract(item, '$.data.events')) = 'ARRAY') iss),
tms AS (
  SELECT evs.*, unnest(json_keys(json_extract(evt, '$.times'))) AS split_name
  FROM evs WHERE json_type(json_extract(evt, '$.times')) = 'OBJECT'),
corr AS (
  SELECT race_key, file_name, element_no, item_no, split_name,
         CASE WHEN json_type(json_extract(evt, '/times/' || split_name || '/time')) IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(evt, '/times/' || split_name || '/time') AS BIGINT)
         END AS split_time,
         issue_id, issue_time, athlete_id
  FROM tms)"""

ISSUE_SPLIT_CORRECTIONS = "WITH" + _CORRECTIONS + "\nSELECT * FROM corr"

REPEATED_CORRECTIONS = "WITH" + _CORRECTIONS + """,
g AS (SELECT race_key, athlete_id, split_name, count(*) AS n_corrections,
             count(DISTINCT split_time) AS n_values
      FROM corr GROUP BY ALL HAVING count(*) >= 2),
l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY race_key, athlete_id, split_name
            ORDER BY issue_time DESC NULLS LAST, file_name DESC, element_no DESC, item_no DESC) AS rn
  FROM corr) WHERE rn = 1)
SELECT g.race_key, g.athlete_id, g.split_name, g.n_corrections, g.n_values,
       l.split_time AS latest_time, l.issue_id AS latest_issue_id
FROM g JOIN l USING (race_key, athlete_id, split_name)"""

ISSUE_ACTIVITY_BY_TYPE = "WITH" + _ISSUES + """
SELECT race_key, type, count(*) AS n_issues, count(DISTINCT issue_id) AS n_issue_ids,
       count(DISTINCT athlete_id) AS n_athletes
FROM issues GROUP BY race_key, type"""

PAIR_RACE_FILES = """
WITH a AS (SELECT split_part(file_name, '.', 1) AS race_key, count(DISTINCT file_name) AS athlete_files
           FROM athlete_docs GROUP BY 1),
i AS (SELECT split_part(file_name, '.', 1) AS race_key, count(DISTINCT file_name) AS issue_files
      FROM issue_docs GROUP BY 1)
SELECT a.race_key, a.athlete_files::INT AS athlete_files, coalesce(i.issue_files, 0)::INT AS issue_files,
       coalesce(i.issue_files, 0) > 0 AS has_issues
FROM a LEFT JOIN i USING (race_key)"""

SCAN_ATHLETE_DOCS = """
SELECT split_part(file_name, '.', 1) AS race_key, file_name, element_no,
       json_extract_string(body, '$.id') AS athlete_id, json_extract_string(body, '$.name') AS name,
       coalesce(json_array_length(json_extract(body, '$.events')), 0)::INT AS event_count
FROM athlete_docs WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'"""

_RACE_KEYS = """
rk AS (SELECT split_part(slug, '.', 1) AS race_key, race_id FROM races)"""

CORRECTED_VS_RECORDED = "WITH" + _CORRECTIONS + "," + _RACE_KEYS + "," + _CURRENT + """,
c2 AS (SELECT corr.*, rk.race_id FROM corr LEFT JOIN rk USING (race_key) WHERE split_time IS NOT NULL)
SELECT c2.file_name, c2.element_no, c2.item_no, c2.split_name, c2.athlete_id, cur.reading_id,
       cur.time AS recorded_time, c2.split_time AS corrected_time, c2.split_time - cur.time AS diff_ms
FROM c2 LEFT JOIN cur ON cur.athlete_id = c2.athlete_id AND cur.race_id = c2.race_id
                     AND cur.split = c2.split_name"""

APPLY_TIME_CORRECTIONS = "WITH" + _CORRECTIONS + "," + _RACE_KEYS + "," + _CURRENT + """,
latest AS (SELECT * FROM (
  SELECT corr.*, rk.race_id,
         row_number() OVER (PARTITION BY corr.athlete_id, rk.race_id, corr.split_name
           ORDER BY issue_time DESC NULLS LAST, file_name DESC, element_no DESC, item_no DESC) AS rn
  FROM corr JOIN rk USING (race_key) WHERE split_time IS NOT NULL) WHERE rn = 1)
SELECT cur.reading_id, cur.athlete_id, cur.race_id, cur.event_id, cur.split,
       cur.time AS time_before, latest.split_time AS time_after, latest.issue_id
FROM cur JOIN latest ON cur.athlete_id = latest.athlete_id AND cur.race_id = latest.race_id
                    AND cur.split = latest.split_name"""

APPLY_STATUS_CHANGES = "WITH" + _ISSUES + "," + _RACE_KEYS + "," + _LATEST_PART + """,
latest AS (SELECT * FROM (
  SELECT issues.athlete_id, rk.race_id, issues.issue_id,
         json_extract_string(item, '$.data.events[0].status') AS status_after,
         row_number() OVER (PARTITION BY issues.athlete_id, rk.race_id
           ORDER BY issue_time DESC NULLS LAST, file_name DESC, element_no DESC, item_no DESC) AS rn
  FROM issues JOIN rk USING (race_key)
  WHERE type = 'changeStatus'
    AND json_type(json_extract(item, '$.data.events[0].status')) = 'VARCHAR') WHERE rn = 1)
SELECT lp.athlete_id, lp.race_id, lp.event_id, lp.status AS status_before, latest.status_after,
       latest.issue_id
FROM lp JOIN latest USING (athlete_id, race_id)"""


def _latest_patch(field: str) -> str:
    return f"""
p_{field} AS (SELECT athlete_id, v AS patch_{field} FROM (
  SELECT athlete_id, json_extract_string(item, '$.data.{field}') AS v,
         row_number() OVER (PARTITION BY athlete_id
           ORDER BY issue_time DESC NULLS LAST, file_name DESC, element_no DESC, item_no DESC) AS rn
  FROM patches WHERE json_type(json_extract(item, '$.data.{field}')) = 'VARCHAR') WHERE rn = 1)"""


APPLY_ATHLETE_PATCHES = "WITH" + _ISSUES + "," + _LATEST_ATHLETE + """,
patches AS (SELECT * FROM issues WHERE collection = 'athlete'),
n AS (SELECT athlete_id, count(*) AS patches FROM patches GROUP BY athlete_id),""" + ",".join(
    _latest_patch(f) for f in ("name", "surname", "birthdate")) + """
SELECT la.athlete_id, coalesce(p_name.patch_name, la.name) AS name,
       coalesce(p_surname.patch_surname, la.surname) AS surname,
       coalesce(p_birthdate.patch_birthdate, la.birthdate) AS birthdate, n.patches
FROM la JOIN n USING (athlete_id)
LEFT JOIN p_name USING (athlete_id) LEFT JOIN p_surname USING (athlete_id)
LEFT JOIN p_birthdate USING (athlete_id)"""


# ---- streamed results (final state after the whole stream) ----------------

STREAM_CHECKPOINT_INGEST = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS rn FROM checkpoint_times)
           WHERE rn = 1)
SELECT reading_id, athlete_id, race_id, event_id, split, netTime, rawTime, ingested_at FROM d
WHERE EXISTS (SELECT 1 FROM course_points c WHERE c.event_id = d.event_id AND c.split = d.split)"""

LIVE_CHECKPOINT_COUNTS = """
WITH d AS (SELECT DISTINCT reading_id, race_id, split, rawTime, ingested_at FROM checkpoint_times
           WHERE rawTime IS NOT NULL AND epoch_us(ingested_at) - epoch_us(rawTime) <= 3600000000)
SELECT race_id, split, make_timestamptz((epoch_us(rawTime) // 300000000) * 300000000) AS window_start,
       count(DISTINCT reading_id) AS passes
FROM d GROUP BY ALL"""

LIVE_RACE_POSITIONS = "WITH" + _CURRENT + """,
course AS (SELECT DISTINCT event_id, split, position FROM course_points),
onc AS (SELECT cur.*, c.position FROM cur JOIN course c USING (event_id, split) WHERE cur.netTime IS NOT NULL),
far AS (SELECT * FROM (
  SELECT athlete_id, race_id, event_id, split AS last_split, position AS last_position,
         netTime::DOUBLE / 1000 AS net_sec,
         row_number() OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY position DESC) AS rn
  FROM onc) WHERE rn = 1)
SELECT race_id, event_id, athlete_id, last_split, last_position::INT AS last_position, net_sec,
       row_number() OVER (PARTITION BY event_id ORDER BY last_position DESC, net_sec, athlete_id)::INT AS place
FROM far"""

# ---- filling genuine gaps ---------------------------------------------------

_GAPS = _SEGMENTS + "," + _EVENT_STD + """,
gparts AS (SELECT DISTINCT p.athlete_id, p.race_id, p.event_id
           FROM participations p JOIN ev USING (event_id) WHERE ev.event_std IN ('media', 'maraton')),
cohort AS (SELECT s.athlete_id, s.race_id, s.event_id, s.split, s.time_split_sec
           FROM seg s JOIN gparts USING (athlete_id, race_id, event_id)
           WHERE s.split <> 'Salida' AND s.time_split_sec IS NOT NULL),
mx AS (
  SELECT athlete_id, race_id, event_id, """ + ", ".join(
    f"""max(time_split_sec) FILTER (WHERE split = '{s}') AS "{s}\"""" for s in _SPLITS) + """
  FROM cohort WHERE split IN ('5K', '10K', '15K', '20K', 'Meta') GROUP BY athlete_id, race_id, event_id),
long AS (UNPIVOT mx ON "5K", "10K", "15K", "20K", "Meta" INTO NAME split VALUE x),
races AS (SELECT DISTINCT race_id FROM mx),
names AS (SELECT unnest(['5K', '10K', '15K', '20K', 'Meta']) AS split),
st AS (
  SELECT r.race_id, n.split, count(l.x) AS n, avg(l.x) AS mean,
         CASE WHEN stddev_pop(l.x) = 0 THEN 1.0 ELSE stddev_pop(l.x) END AS scale
  FROM races r CROSS JOIN names n
  LEFT JOIN long l ON l.race_id = r.race_id AND l.split = n.split
  GROUP BY r.race_id, n.split),
z AS (SELECT mx.athlete_id, mx.race_id, mx.event_id, """ + ", ".join(
    f'(mx."{s}" - s{i}.mean) / s{i}.scale AS "{s}"' for i, s in enumerate(_SPLITS)) + \
    "\n  FROM mx " + " ".join(
    f"JOIN st s{i} ON s{i}.race_id = mx.race_id AND s{i}.split = '{s}'"
    for i, s in enumerate(_SPLITS)) + """),
gcells AS (
  SELECT u.athlete_id, u.race_id, u.event_id, u.split
  FROM (SELECT athlete_id, race_id, event_id,
               unnest(['5K', '10K', '15K', '20K', 'Meta']) AS split,
               unnest([""" + ", ".join(f'"{s}"' for s in _SPLITS) + """]) AS v
        FROM z) u
  JOIN st ON st.race_id = u.race_id AND st.split = u.split
  WHERE u.v IS NULL AND st.n > 0)""" + _PAIRS.replace("@CELLS@", "gcells").replace("@MATRIX@", "z") + """,
gest AS (
  SELECT athlete_id, race_id, event_id, split,
         CASE WHEN max(CASE WHEN distance = 0 THEN 1 ELSE 0 END) = 1
                THEN avg(CASE WHEN distance = 0 THEN v END)
              ELSE sum(v / distance) / sum(1.0 / distance) END AS imputed_z
  FROM nb WHERE rank <= 5 GROUP BY ALL),
gimp AS (
  SELECT g.athlete_id, g.race_id, g.event_id, g.split,
         coalesce(e.imputed_z, f.fallback_z) * s.scale + s.mean AS imputed_sec
  FROM gcells g
  LEFT JOIN gest e USING (athlete_id, race_id, event_id, split)
  LEFT JOIN fallback f ON f.race_id = g.race_id AND f.split = g.split
  JOIN st s ON s.race_id = g.race_id AND s.split = g.split)"""

KNN_IMPUTE_ALL_GAPS = "WITH" + _GAPS + "\nSELECT * FROM gimp"

FILLED_SEGMENT_TIMES = "WITH" + _GAPS + """
SELECT athlete_id, race_id, event_id, split, x AS seconds, false AS imputed FROM long
UNION ALL
SELECT athlete_id, race_id, event_id, split, imputed_sec, true FROM gimp WHERE imputed_sec IS NOT NULL"""

KNN_IMPUTE_TUNED_RUN = _impute(_GRID) + _GRID_SCORES + """,
chosen AS (SELECT race_id FROM cand GROUP BY race_id ORDER BY count(*) DESC, race_id LIMIT 1),
fin AS (SELECT e.* FROM evals e JOIN best b USING (race_id) JOIN chosen USING (race_id)
        WHERE e.k = b.k AND e.weights = b.weights),
names2 AS (SELECT unnest(['5K', '10K', '15K', '20K', 'Meta', 'ALL']) AS split)
SELECT c.race_id, n.split, b.k::INT AS best_k, b.weights AS best_weights,
       count(f.split) AS n_masked, avg(f.abs_error_sec) AS mae_seconds
FROM chosen c JOIN best b USING (race_id) CROSS JOIN names2 n
LEFT JOIN fin f ON f.race_id = c.race_id AND (f.split = n.split OR n.split = 'ALL')
GROUP BY c.race_id, n.split, b.k, b.weights"""

# ---- athlete documents and whole-table jobs --------------------------------

_DOC_CHECKPOINTS = """
recs AS (SELECT file_name, element_no, body::JSON AS j FROM athlete_docs
         WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
withid AS (SELECT *, json_extract_string(j, '$.id') AS athlete_id FROM recs
           WHERE json_extract_string(j, '$.id') IS NOT NULL),
evs AS (SELECT w.*, json_extract(j, '$.events[' || e || ']') AS evt
        FROM (SELECT *, unnest(range(json_array_length(json_extract(j, '$.events'))::BIGINT)) AS e
              FROM withid WHERE json_type(json_extract(j, '$.events')) = 'ARRAY') w),
tms AS (SELECT evs.*, json_extract_string(evt, '$.event_id') AS event_id,
               unnest(json_keys(json_extract(evt, '$.times'))) AS split
        FROM evs WHERE json_type(json_extract(evt, '$.times')) = 'OBJECT'),
docrows AS (
  SELECT t.file_name, t.element_no, t.athlete_id, re.race_id, t.event_id, t.split,
         try_cast(json_extract_string(evt, '/times/' || split || '/distance') AS DOUBLE) AS distance,
         try_cast(json_extract_string(evt, '/times/' || split || '/netTime') AS BIGINT) AS netTime,
         try_cast(json_extract_string(evt, '/times/' || split || '/rawTime') AS TIMESTAMPTZ) AS rawTime
  FROM tms t LEFT JOIN race_events re USING (event_id))"""

NORMALIZE_ATHLETE_DOCS = "WITH" + _DOC_CHECKPOINTS + """
SELECT athlete_id, race_id, event_id, split, distance, netTime, netTime::DOUBLE / 1000 AS net_sec, rawTime
FROM docrows"""

UPSERT_ATHLETE_DOCS = "WITH" + _DOC_CHECKPOINTS + "," + _CURRENT + """,
latestdoc AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split
                               ORDER BY element_no DESC, file_name DESC) AS rn FROM docrows) WHERE rn = 1),
docparts AS (SELECT DISTINCT athlete_id, race_id, event_id FROM latestdoc)
SELECT athlete_id, race_id, event_id, split, netTime, 'doc' AS source FROM latestdoc
UNION ALL
SELECT c.athlete_id, c.race_id, c.event_id, c.split, c.netTime, 'table' FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM docparts d WHERE d.athlete_id = c.athlete_id
                  AND d.race_id = c.race_id AND d.event_id = c.event_id)"""


def _ingest_counts(table: str, rejected: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({rejected})) AS rows_kept,
       count(*) FILTER (WHERE {rejected}) AS rows_quarantined
FROM {table}"""


RACE_TABLES_INGEST = "\nUNION ALL".join([
    _ingest_counts("races", "race_id IS NULL"),
    _ingest_counts("race_events", "event_id IS NULL"),
    _ingest_counts("course_points", "event_id IS NULL OR split IS NULL"),
    _ingest_counts("athletes", "athlete_id IS NULL OR (birthdate IS NOT NULL AND NOT coalesce("
                               "regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                               "AND try_strptime(birthdate, '%Y-%m-%d') IS NOT NULL, false))"),
    _ingest_counts("participations", "athlete_id IS NULL OR race_id IS NULL OR event_id IS NULL"),
    _ingest_counts("checkpoint_times",
                   "athlete_id IS NULL OR race_id IS NULL OR event_id IS NULL OR split IS NULL"),
])

PREVIEW_RACES = """
WITH s AS (SELECT split_part(file_name, '.', 1) AS race_key, file_name, element_no, body FROM athlete_docs
           WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
c AS (SELECT race_key, count(*) AS n_records FROM s GROUP BY race_key),
first_three AS (SELECT * FROM s WHERE race_key = (SELECT min(race_key) FROM s)
                ORDER BY file_name, element_no LIMIT 3),
p AS (SELECT race_key, list(body ORDER BY file_name, element_no) AS preview FROM first_three GROUP BY race_key)
SELECT c.race_key, c.n_records, p.preview FROM c LEFT JOIN p USING (race_key)"""

CORRECTION_IMPACT = "WITH" + _CORRECTIONS + "," + _RACE_KEYS + "," + _CURRENT + "," + _LATEST_PART + """,
latest AS (SELECT * FROM (
  SELECT corr.*, rk.race_id,
         row_number() OVER (PARTITION BY corr.athlete_id, rk.race_id, corr.split_name
           ORDER BY issue_time DESC NULLS LAST, file_name DESC, element_no DESC, item_no DESC) AS rn
  FROM corr JOIN rk USING (race_key) WHERE split_time IS NOT NULL) WHERE rn = 1),
rows AS (
  SELECT lp.athlete_id, lp.race_id, lp.event_id, cur.time AS time_before,
         coalesce(l.split_time, cur.time) AS time_after, l.issue_id
  FROM lp JOIN cur USING (athlete_id, race_id, event_id)
  LEFT JOIN latest l ON l.athlete_id = lp.athlete_id AND l.race_id = lp.race_id AND l.split_name = 'Meta'
  WHERE lp.status = 'finished' AND cur.split = 'Meta'),
pb AS (SELECT athlete_id, race_id, event_id,
              rank() OVER (PARTITION BY event_id ORDER BY time_before)::INT AS place_before
       FROM rows WHERE time_before IS NOT NULL),
pa AS (SELECT athlete_id, race_id, event_id,
              rank() OVER (PARTITION BY event_id ORDER BY time_after)::INT AS place_after
       FROM rows WHERE time_after IS NOT NULL)
SELECT r.athlete_id, r.race_id, r.event_id, r.time_before, r.time_after, pb.place_before, pa.place_after,
       r.issue_id
FROM rows r LEFT JOIN pb USING (athlete_id, race_id, event_id) LEFT JOIN pa USING (athlete_id, race_id, event_id)
WHERE r.time_before IS DISTINCT FROM r.time_after OR pb.place_before IS DISTINCT FROM pa.place_after"""

SHARED_CHIP_SUSPECTS = "WITH" + _CURRENT + """,
course AS (SELECT DISTINCT event_id, split FROM course_points WHERE position <> 0),
points AS (SELECT event_id, count(*) AS points FROM course GROUP BY event_id),
passes AS (SELECT c.athlete_id, c.race_id, c.event_id, c.split, epoch_us(c.rawTime) AS at
           FROM cur c JOIN course USING (event_id, split) WHERE c.rawTime IS NOT NULL),
together AS (
  SELECT a.race_id, a.event_id, a.athlete_id AS athlete_a, b.athlete_id AS athlete_b, count(*) AS n,
         max(abs(a.at - b.at))::DOUBLE / 1000000 AS largest_gap_sec
  FROM passes a JOIN passes b ON a.race_id = b.race_id AND a.event_id = b.event_id AND a.split = b.split
       AND a.athlete_id < b.athlete_id AND abs(a.at - b.at) <= 5000000 GROUP BY ALL)
SELECT race_id, event_id, athlete_a, athlete_b, largest_gap_sec
FROM together JOIN points USING (event_id) WHERE n = points"""


LIVE_INCIDENTS = "WITH" + _CORRECTIONS + "," + _RACE_KEYS + "," + _CURRENT + """,
course AS (SELECT DISTINCT event_id, split, position FROM course_points),
furthest AS (SELECT athlete_id, race_id, event_id, max(position) AS position
             FROM cur JOIN course USING (event_id, split) GROUP BY ALL),
skipped AS (
  SELECT f.athlete_id, f.race_id, f.event_id, c.split FROM furthest f JOIN course c USING (event_id)
  WHERE c.position < f.position AND NOT EXISTS (
    SELECT 1 FROM cur r WHERE r.athlete_id = f.athlete_id AND r.race_id = f.race_id AND r.event_id = f.event_id
                              AND r.split = c.split)),
timed AS (SELECT c.*, p.position FROM cur c JOIN course p USING (event_id, split) WHERE c.netTime IS NOT NULL),
steps AS (SELECT *, netTime - lag(netTime) OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY position) AS step
          FROM timed),
incidents AS (
  SELECT *, 'skipped' AS kind FROM skipped
  UNION ALL SELECT athlete_id, race_id, event_id, split, 'inverted' FROM steps WHERE step < 0
  UNION ALL SELECT athlete_id, race_id, event_id, split, 'no_time' FROM cur WHERE netTime IS NULL
  UNION ALL SELECT athlete_id, race_id, event_id, split, 'unknown_split' FROM cur
            WHERE (event_id, split) NOT IN (SELECT event_id, split FROM course))
SELECT i.*, EXISTS (SELECT 1 FROM corr c JOIN rk USING (race_key) WHERE c.split_time IS NOT NULL
                    AND c.athlete_id = i.athlete_id AND rk.race_id = i.race_id AND c.split_name = i.split) AS handled
FROM incidents i"""


# ---- official state: tables, athlete documents and issues together ---------


def _latest_event_patch(name: str, issue_type: str, field: str) -> str:
    return f"""
{name} AS (SELECT * FROM (
  SELECT issues.athlete_id, rk.race_id, json_extract_string(item, '$.data.events[0].{field}') AS after,
         row_number() OVER (PARTITION BY issues.athlete_id, rk.race_id
           ORDER BY issue_time DESC NULLS LAST, file_name DESC, element_no DESC, item_no DESC) AS rn
  FROM issues JOIN rk USING (race_key) WHERE type = '{issue_type}'
    AND json_type(json_extract(item, '$.data.events[0].{field}')) = 'VARCHAR') WHERE rn = 1)"""


_OFFICIAL = _CORRECTIONS + "," + _RACE_KEYS + "," + _CURRENT + "," + _EVENT_STD + "," + (
    _DOC_CHECKPOINTS.replace("evs AS", "doc_evs AS").replace("FROM evs", "FROM doc_evs").replace("SELECT evs.*", "SELECT doc_evs.*")
    .replace("tms AS", "doc_tms AS").replace("FROM tms t", "FROM doc_tms t")) + "," + _latest_event_patch(
    "new_status", "changeStatus", "status") + "," + _latest_event_patch("new_category", "changeRanking", "category") + """,
doc_parts AS (SELECT * FROM (
  SELECT athlete_id, re.race_id, re.event_id, json_extract_string(evt, '$.status') AS status,
         json_extract_string(evt, '$.category') AS category,
         row_number() OVER (PARTITION BY athlete_id, re.event_id ORDER BY element_no DESC, file_name DESC) AS rn
  FROM doc_evs JOIN race_events re ON re.event_id = json_extract_string(evt, '$.event_id')) WHERE rn = 1),
table_parts AS (SELECT * FROM (
  SELECT athlete_id, race_id, event_id, status, category,
         row_number() OVER (PARTITION BY athlete_id, race_id, event_id
                            ORDER BY updated_at DESC, status, category NULLS LAST) AS rn FROM participations)
  WHERE rn = 1 AND (athlete_id, race_id, event_id) NOT IN (SELECT athlete_id, race_id, event_id FROM doc_parts)),
both_parts AS (SELECT *, 'doc' AS source FROM doc_parts UNION ALL SELECT *, 'table' FROM table_parts),
op AS (SELECT p.athlete_id, p.race_id, p.event_id, source, coalesce(s.after, status) AS status,
              coalesce(c.after, category) AS category
       FROM both_parts p LEFT JOIN new_status s USING (athlete_id, race_id) LEFT JOIN new_category c USING (athlete_id, race_id)),
fixes AS (SELECT * FROM (
  SELECT corr.athlete_id, rk.race_id, corr.split_name AS split, split_time,
         row_number() OVER (PARTITION BY corr.athlete_id, rk.race_id, corr.split_name
           ORDER BY issue_time DESC NULLS LAST, file_name DESC, element_no DESC, item_no DESC) AS rn
  FROM corr JOIN rk USING (race_key) WHERE split_time IS NOT NULL) WHERE rn = 1),
doc_reads AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split ORDER BY element_no DESC, file_name DESC) AS rn
  FROM docrows) WHERE rn = 1),
reads AS (
  SELECT op.athlete_id, op.race_id, op.event_id, split, NULL::BIGINT AS time, rawTime
  FROM op JOIN doc_reads USING (athlete_id, race_id, event_id) WHERE source = 'doc'
  UNION ALL SELECT op.athlete_id, op.race_id, op.event_id, split, time, rawTime
  FROM op JOIN cur USING (athlete_id, race_id, event_id) WHERE source = 'table'),
oc AS (
  SELECT r.athlete_id, r.race_id, r.event_id, r.split,
         coalesce(f.split_time, r.time, floor((epoch_us(r.rawTime) - epoch_us(g.gun_time)) / 1000)::BIGINT) AS official_ms
  FROM reads r LEFT JOIN fixes f USING (athlete_id, race_id, split) LEFT JOIN race_events g ON g.event_id = r.event_id)"""

RACE_BUNDLE = "WITH" + _OFFICIAL + """,
course_rows AS (SELECT DISTINCT event_id, split, position FROM course_points),
flags AS (
  SELECT op.athlete_id, op.race_id, op.event_id, c.position,
         NOT EXISTS (SELECT 1 FROM oc WHERE oc.athlete_id = op.athlete_id AND oc.race_id = op.race_id
                     AND oc.event_id = op.event_id AND oc.split = c.split) AS miss
  FROM op JOIN course_rows c USING (event_id)),
islands AS (SELECT *, position - row_number() OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY position) AS g
            FROM flags WHERE miss),
lengths AS (SELECT athlete_id, race_id, event_id, g, count(*) AS n FROM islands GROUP BY ALL),
gaps AS (SELECT athlete_id, race_id, event_id, sum(n)::INT AS missing, max(n)::INT AS longest FROM lengths GROUP BY ALL)
SELECT athlete_id, race_id, event_id, source, status, category, event_std,
       coalesce(missing, 0) AS splits_missing, coalesce(longest, 0) AS max_consecutive_missing
FROM op LEFT JOIN gaps USING (athlete_id, race_id, event_id)
LEFT JOIN (SELECT event_id, event_std FROM ev) USING (event_id)"""

_RESULTS = _OFFICIAL + """,
finishes AS (
  SELECT op.*, official_ms, coalesce(status = 'finished' AND official_ms IS NOT NULL, false) AS ranked
  FROM op LEFT JOIN (SELECT * FROM oc WHERE split = 'Meta') USING (athlete_id, race_id, event_id)),
official AS (
  SELECT athlete_id, race_id, event_id, status, category, official_ms,
         CASE WHEN ranked THEN rank() OVER (PARTITION BY event_id, ranked ORDER BY official_ms) END::INT AS place,
         CASE WHEN ranked AND category IS NOT NULL
              THEN rank() OVER (PARTITION BY event_id, ranked, category ORDER BY official_ms) END::INT AS category_place
  FROM finishes)"""

OFFICIAL_RESULTS = "WITH" + _RESULTS + "\nSELECT * FROM official"

RACE_RULES = "WITH" + _RESULTS + """,
covered AS (SELECT o.*, event_std FROM official o JOIN (SELECT event_id, event_std FROM ev) USING (event_id)
            WHERE place IS NOT NULL AND event_std IN ('media', 'maraton')),
between_points AS (SELECT DISTINCT event_id, split FROM course_points WHERE position > 0 AND split <> 'Meta'),
missed AS (
  SELECT c.athlete_id, c.race_id, c.event_id, count(*) AS n FROM covered c JOIN between_points b USING (event_id)
  WHERE NOT EXISTS (SELECT 1 FROM oc WHERE oc.athlete_id = c.athlete_id AND oc.race_id = c.race_id
                    AND oc.event_id = c.event_id AND oc.split = b.split) GROUP BY ALL),
judged AS (
  SELECT c.*, coalesce(n, 0) AS n,
         official_ms > CASE event_std WHEN 'media' THEN 10800000 ELSE 21600000 END AS late
  FROM covered c LEFT JOIN missed USING (athlete_id, race_id, event_id)),
ruled AS (SELECT *, CASE WHEN NOT late THEN official_ms + 120000 * n END AS ruled_ms FROM judged)
SELECT athlete_id, race_id, event_id, (n + late::INT)::INT AS broken_rules, 120 * n AS penalty_sec, late AS disqualified,
       ruled_ms, CASE WHEN NOT late THEN rank() OVER (PARTITION BY event_id ORDER BY ruled_ms NULLS LAST) END::INT AS ruled_place
FROM ruled"""

GENERAL_RANKING = "WITH" + _RESULTS + """,
stages AS (
  SELECT race_id, event_id, row_number() OVER (PARTITION BY race_id ORDER BY gun_time, event_id)::INT AS stage_no
  FROM race_events WHERE regexp_full_match(regexp_replace(trim(strip_accents(lower(trim(event_name)))), '\\s+', ' ', 'g'),
                                           '(stage|etapa) [0-9]+')),
ran AS (SELECT race_id, stage_no, athlete_id, official_ms FROM official JOIN stages USING (race_id, event_id)
        WHERE place IS NOT NULL),
totals AS (
  SELECT a.race_id, a.stage_no, a.athlete_id, sum(b.official_ms)::BIGINT AS total_ms
  FROM ran a JOIN ran b ON b.race_id = a.race_id AND b.athlete_id = a.athlete_id AND b.stage_no <= a.stage_no
  GROUP BY ALL HAVING count(*) = a.stage_no)
SELECT *, rank() OVER (PARTITION BY race_id, stage_no ORDER BY total_ms)::INT AS place,
       total_ms - min(total_ms) OVER (PARTITION BY race_id, stage_no) AS gap_ms FROM totals"""

_CORE = "CASE WHEN regexp_full_match(trim({0}), '[0-9]+') THEN ltrim(trim({0}), '0') ELSE lower(trim({0})) END"

UNMATCHED_ISSUE_ATHLETES = "WITH" + _OFFICIAL + """,
people AS (SELECT DISTINCT race_id, athlete_id FROM participations UNION SELECT race_id, athlete_id FROM doc_parts)
SELECT file_name, element_no, item_no, rk.race_id, i.athlete_id, count(p.athlete_id)::INT AS candidates,
       CASE WHEN count(p.athlete_id) = 1 THEN min(p.athlete_id) END AS suggested_id
FROM issues i LEFT JOIN rk USING (race_key)
LEFT JOIN people p ON p.race_id = rk.race_id AND """ + _CORE.format("p.athlete_id") + " = " + _CORE.format("i.athlete_id") + """
WHERE i.athlete_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM people x WHERE x.race_id = rk.race_id AND x.athlete_id = i.athlete_id)
GROUP BY ALL"""

COURSE_SECTION_PEAKS = "WITH" + _CURRENT + """,
course AS (SELECT DISTINCT event_id, split, position FROM course_points),
passes AS (
  SELECT athlete_id, race_id, event_id, rawTime AS entered, arg_max(split, position) AS split, max(position) AS position
  FROM cur JOIN course USING (event_id, split) WHERE rawTime IS NOT NULL GROUP BY ALL),
stays AS (SELECT *, lead(entered) OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY entered) AS gone FROM passes),
on_course AS (SELECT * FROM stays WHERE gone IS NOT NULL
              AND position < (SELECT max(position) FROM course c WHERE c.event_id = stays.event_id)),
filled AS (
  SELECT a.race_id, a.event_id, a.split, a.entered AS moment, count(DISTINCT (b.athlete_id, b.entered)) AS runners
  FROM on_course a JOIN on_course b ON b.race_id = a.race_id AND b.event_id = a.event_id AND b.split = a.split
       AND b.entered <= a.entered AND a.entered < b.gone GROUP BY ALL)
SELECT race_id, event_id, split, max(runners) AS peak_runners, arg_max(moment, row(runners, -epoch_us(moment))) AS peak_at
FROM filled GROUP BY ALL"""

RUNNER_OVERTAKES = "WITH" + _CURRENT + """,
course AS (SELECT *, lead(split) OVER (PARTITION BY event_id ORDER BY position) AS to_split
           FROM (SELECT DISTINCT event_id, split, position FROM course_points)),
sec AS (SELECT a.athlete_id, a.race_id, a.event_id, a.split AS from_split, c.to_split, a.rawTime AS s, b.rawTime AS e
        FROM cur a JOIN course c USING (event_id, split)
        JOIN cur b ON b.athlete_id = a.athlete_id AND b.race_id = a.race_id AND b.event_id = a.event_id AND b.split = c.to_split
        WHERE a.rawTime IS NOT NULL AND b.rawTime IS NOT NULL)
SELECT a.athlete_id, a.race_id, a.event_id, a.from_split, a.to_split,
       count(*) FILTER (WHERE a.s > b.s AND a.e < b.e) AS overtook,
       count(*) FILTER (WHERE a.s < b.s AND a.e > b.e) AS overtaken_by
FROM sec a JOIN sec b USING (race_id, event_id, from_split, to_split) GROUP BY ALL"""
