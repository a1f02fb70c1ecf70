"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each constant is a complete query over the input tables registered as views under their own
names. The SQL is written independently of the Spark plans: hourly tick aggregations expand
intervals minute by minute, gaps come from lag windows and interpolation from ordered
frames, so agreement checks the closed forms the Spark jobs use.
"""

from __future__ import annotations

# Shared steps as common table expressions -----------------------------------------------

_CTE_COHORT = """
cr AS (
  SELECT stay_id, subject_id, charttime, itemid,
         CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS valuenum
  FROM chart_readings),
win AS (
  SELECT stay_id, subject_id, suspected_infection_time AS onset,
         suspected_infection_time - INTERVAL 24 HOUR AS lo,
         suspected_infection_time + INTERVAL 48 HOUR AS hi
  FROM infection_onsets),
short_ids AS (
  SELECT stay_id FROM stay_hours GROUP BY stay_id HAVING max(hr) - min(hr) < 12),
gap_rows AS (
  SELECT c.stay_id,
         epoch_us(c.charttime)
           - epoch_us(lag(c.charttime) OVER (PARTITION BY c.stay_id ORDER BY c.charttime)) AS g
  FROM chart_readings c JOIN win w ON c.stay_id = w.stay_id
  WHERE c.charttime BETWEEN w.lo AND w.hi),
gapped_ids AS (SELECT DISTINCT stay_id FROM gap_rows WHERE g > 21600000000),
adult_ids AS (SELECT DISTINCT subject_id FROM admission_ages WHERE age >= 18),
unit_ids AS (
  SELECT DISTINCT subject_id FROM icu_stays
  WHERE first_careunit = 'Medical Intensive Care Unit (MICU)'),
ranked AS (
  SELECT stay_id, subject_id,
         row_number() OVER (PARTITION BY subject_id
                            ORDER BY suspected_infection_time, stay_id) AS rn_first,
         row_number() OVER (PARTITION BY subject_id
                            ORDER BY suspected_infection_time DESC, stay_id) AS rn_latest
  FROM infection_onsets),
died_ids AS (
  SELECT r.stay_id FROM ranked r JOIN win w ON r.stay_id = w.stay_id
  JOIN patient_info p ON p.subject_id = r.subject_id
  WHERE r.rn_latest = 1 AND p.dod IS NOT NULL
    AND CAST(p.dod AS TIMESTAMP) BETWEEN w.hi AND w.hi + INTERVAL 24 HOUR),
audit AS (
  SELECT o.stay_id, o.subject_id,
         o.stay_id IN (SELECT stay_id FROM short_ids) AS short_stay,
         o.stay_id IN (SELECT stay_id FROM gapped_ids) AS gapped,
         o.subject_id NOT IN (SELECT subject_id FROM adult_ids) AS no_adult_admission,
         o.subject_id NOT IN (SELECT subject_id FROM unit_ids) AS no_target_unit,
         r.rn_first <> 1 AS not_first_episode,
         o.stay_id IN (SELECT stay_id FROM died_ids) AS death_after_window
  FROM infection_onsets o JOIN ranked r ON o.stay_id = r.stay_id),
audit_kept AS (
  SELECT *, NOT (short_stay OR gapped OR no_adult_admission OR no_target_unit
                 OR not_first_episode OR death_after_window) AS kept
  FROM audit),
cohort AS (
  SELECT o.* FROM infection_onsets o JOIN audit_kept a ON o.stay_id = a.stay_id WHERE a.kept),
cw AS (SELECT w.* FROM win w WHERE w.stay_id IN (SELECT stay_id FROM cohort)),
state_items AS (SELECT itemid, abbr, ordinal FROM item_labels WHERE list_name = 'state'),
action_items AS (SELECT itemid, abbr, ordinal FROM item_labels WHERE list_name = 'action'),
wcr AS (
  SELECT c.stay_id, c.charttime, c.itemid, c.valuenum
  FROM cr c JOIN cw ON c.stay_id = cw.stay_id
  WHERE c.itemid IN (SELECT itemid FROM state_items) AND c.charttime BETWEEN cw.lo AND cw.hi),
winf AS (
  SELECT i.stay_id, i.itemid,
         greatest(i.starttime, cw.lo) AS starttime, least(i.endtime, cw.hi) AS endtime,
         CASE WHEN epoch_us(i.endtime) - epoch_us(i.starttime) <> 0 THEN
           (CASE WHEN isnan(i.amount) THEN NULL ELSE i.amount END)
           * ((epoch_us(least(i.endtime, cw.hi)) - epoch_us(greatest(i.starttime, cw.lo))) / 1e6)
           / ((epoch_us(i.endtime) - epoch_us(i.starttime)) / 1e6) END AS amount
  FROM infusions i JOIN cw ON i.stay_id = cw.stay_id
  WHERE i.itemid IN (SELECT itemid FROM action_items)
    AND i.starttime <= cw.hi AND i.endtime >= cw.lo),
wpd AS (
  SELECT p.stay_id, greatest(p.starttime, cw.lo) AS starttime,
         least(p.endtime, cw.hi) AS endtime,
         CAST(CASE WHEN isnan(p.norepinephrine_equivalent_dose) THEN NULL
                   ELSE p.norepinephrine_equivalent_dose END AS DOUBLE)
           AS norepinephrine_equivalent_dose
  FROM pressor_doses p JOIN cw ON p.stay_id = cw.stay_id
  WHERE p.starttime <= cw.hi AND p.endtime >= cw.lo)"""

_CTE_FEATURES = """,
cohort_size AS (SELECT count(*) AS n FROM cohort),
coverage AS (
  SELECT s.itemid, s.abbr, s.ordinal, CAST(coalesce(c.stays, 0) AS BIGINT) AS stays,
         CASE WHEN (SELECT n FROM cohort_size) > 0
              THEN coalesce(c.stays, 0) / (SELECT n FROM cohort_size) END AS share
  FROM state_items s LEFT JOIN (
    SELECT itemid, count(DISTINCT stay_id) AS stays FROM wcr GROUP BY itemid) c
  ON s.itemid = c.itemid),
covered AS (SELECT * FROM coverage WHERE share >= 0.2 OR abbr = 'TemperatureC'),
xr AS (
  SELECT w.stay_id, w.charttime, w.itemid, c.abbr,
         CASE WHEN c.abbr IN ('SpO2', 'BUN', 'Creatinine_serum', 'Creatinine_wholeblood',
                              'TotalBilirubin', 'DirectBilirubin', 'INR')
              THEN CASE WHEN w.valuenum + 0.1 > 0 THEN ln(w.valuenum + 0.1) END
              ELSE w.valuenum END AS x
  FROM wcr w JOIN covered c ON w.itemid = c.itemid),
scales AS (SELECT itemid, min(x) AS x_min, max(x) AS x_max FROM xr GROUP BY itemid),
ssr AS (
  SELECT r.stay_id, r.charttime, r.itemid, r.abbr,
         CASE WHEN s.x_max > s.x_min THEN (r.x - s.x_min) / (s.x_max - s.x_min) END AS value
  FROM xr r JOIN scales s ON r.itemid = s.itemid)"""

_CTE_GRID = """,
series_steps AS (
  SELECT stay_id, itemid,
         epoch_us(charttime) - epoch_us(lag(charttime) OVER (
           PARTITION BY stay_id, itemid ORDER BY charttime)) AS step
  FROM ssr),
series_flags AS (
  SELECT stay_id, itemid, count(*) >= 3 AND bool_and(coalesce(step = 3600000000, TRUE)) AS hourly
  FROM series_steps GROUP BY stay_id, itemid),
series_spans AS (
  SELECT stay_id, itemid, any_value(abbr) AS abbr,
         date_trunc('hour', min(charttime)) AS first_hour,
         date_trunc('hour', max(charttime)) AS last_hour
  FROM ssr GROUP BY stay_id, itemid),
grid AS (
  SELECT stay_id, itemid, abbr,
         unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour
  FROM series_spans),
placed AS (
  SELECT r.stay_id, r.itemid, date_trunc('hour', r.charttime) AS hour, avg(r.value) AS value
  FROM ssr r JOIN series_flags f ON r.stay_id = f.stay_id AND r.itemid = f.itemid
  WHERE r.charttime = date_trunc('hour', r.charttime) OR f.hourly
  GROUP BY 1, 2, 3),
onhour AS (
  SELECT g.stay_id, g.itemid, g.abbr, g.hour, p.value
  FROM grid g LEFT JOIN placed p
  ON g.stay_id = p.stay_id AND g.itemid = p.itemid AND g.hour = p.hour),
interp_pts AS (
  SELECT *, epoch(hour) / 3600.0 AS h,
         last_value(CASE WHEN value IS NOT NULL THEN epoch(hour) / 3600.0 END IGNORE NULLS) OVER (
           PARTITION BY stay_id, itemid ORDER BY hour
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h1,
         last_value(value IGNORE NULLS) OVER (
           PARTITION BY stay_id, itemid ORDER BY hour
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v1,
         first_value(CASE WHEN value IS NOT NULL THEN epoch(hour) / 3600.0 END IGNORE NULLS) OVER (
           PARTITION BY stay_id, itemid ORDER BY hour
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS h2,
         first_value(value IGNORE NULLS) OVER (
           PARTITION BY stay_id, itemid ORDER BY hour
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v2
  FROM onhour),
interp AS (
  SELECT stay_id, itemid, abbr, hour,
         CASE WHEN value IS NOT NULL THEN value
              WHEN v1 IS NOT NULL AND v2 IS NOT NULL THEN v1 + (v2 - v1) * (h - h1) / (h2 - h1)
              WHEN v1 IS NOT NULL THEN v1 END AS value
  FROM interp_pts),
row_hours AS (
  SELECT o.stay_id, o.hour, CAST(min(s.ordinal) AS INTEGER) AS first_ordinal,
         CAST(count(*) AS INTEGER) AS features
  FROM onhour o JOIN state_items s ON o.itemid = s.itemid GROUP BY o.stay_id, o.hour),
stay_means AS (
  SELECT stay_id, itemid, avg(value) AS m FROM interp GROUP BY stay_id, itemid),
panel_items AS (
  SELECT rh.stay_id, rh.hour, rh.first_ordinal, c.itemid, c.abbr, c.ordinal
  FROM row_hours rh, covered c)"""

_CTE_ACTIONS = """,
fluid_rates AS (
  SELECT w.stay_id, a.abbr, w.starttime, w.endtime, w.amount,
         (epoch_us(w.endtime) - epoch_us(w.starttime)) / 6e7 AS duration,
         CASE WHEN epoch_us(w.endtime) - epoch_us(w.starttime) <> 0
              THEN w.amount / ((epoch_us(w.endtime) - epoch_us(w.starttime)) / 6e7) END
           AS value_per_minute
  FROM winf w JOIN action_items a ON w.itemid = a.itemid
  WHERE contains(a.abbr, 'NaCl_0_9%') OR contains(a.abbr, 'Dextrose_5%')),
fluid_ivals AS (
  SELECT row_number() OVER () AS iid, *,
         CAST(trunc((epoch_us(endtime) - epoch_us(starttime)) / 60000000) AS BIGINT) AS n
  FROM fluid_rates),
fluid_ticks AS (
  SELECT iid, stay_id, abbr, value_per_minute,
         date_trunc('hour', starttime + to_minutes(unnest(generate_series(0, n - 1)))) AS hour
  FROM fluid_ivals WHERE n > 0),
fluid_ival_hours AS (
  SELECT iid, stay_id, abbr, hour, any_value(value_per_minute) AS vpm, count(*) AS ticks
  FROM fluid_ticks GROUP BY iid, stay_id, abbr, hour),
fluid_hour_vol AS (
  SELECT stay_id, abbr, hour, sum(CASE WHEN vpm IS NOT NULL THEN ticks * vpm END) AS volume
  FROM fluid_ival_hours GROUP BY stay_id, abbr, hour),
fluid_spans AS (
  SELECT stay_id, abbr, min(hour) AS h0, max(hour) AS h1 FROM fluid_hour_vol GROUP BY 1, 2),
fluid_filled AS (
  SELECT g.stay_id, g.abbr, g.hour, coalesce(v.volume, 0.0) AS volume
  FROM (SELECT stay_id, abbr, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour
        FROM fluid_spans) g
  LEFT JOIN fluid_hour_vol v ON g.stay_id = v.stay_id AND g.abbr = v.abbr AND g.hour = v.hour),
fluid_actions AS (
  SELECT d.hour AS starttime, d.volume AS "Dextrose_5%_per_hour",
         s.volume AS "NaCl_0_9%_per_hour", d.volume + s.volume AS IV_fluid_bolus_per_hour,
         CAST(CASE WHEN round(d.volume + s.volume, 9) <= 0 THEN 1
                   WHEN round(d.volume + s.volume, 9) <= 12.5 THEN 2
                   WHEN round(d.volume + s.volume, 9) <= 45 THEN 3
                   WHEN round(d.volume + s.volume, 9) <= 132.5 THEN 4 ELSE 5 END AS INTEGER)
           AS Discretized_IV_fluid_bolus,
         d.stay_id
  FROM fluid_filled d JOIN fluid_filled s
  ON d.stay_id = s.stay_id AND d.hour = s.hour
  WHERE d.abbr = 'Dextrose_5%' AND s.abbr = 'NaCl_0_9%'),
pressor_ivals AS (
  SELECT *, CAST(trunc((epoch_us(endtime) - epoch_us(starttime)) / 60000000) AS BIGINT) AS n
  FROM wpd),
pressor_ticks AS (
  SELECT stay_id, norepinephrine_equivalent_dose AS dose,
         date_trunc('hour', starttime + to_minutes(unnest(generate_series(0, n - 1)))) AS hour
  FROM pressor_ivals WHERE n > 0),
pressor_hour AS (
  SELECT stay_id, hour, max(dose) AS peak FROM pressor_ticks GROUP BY stay_id, hour),
pressor_actions AS (
  SELECT g.stay_id, g.hour AS starttime,
         coalesce(p.peak, 0.0) AS norepinephrine_equivalent_dose,
         CAST(CASE WHEN coalesce(p.peak, 0.0) <= 0 THEN 1
                   WHEN coalesce(p.peak, 0.0) <= 0.08 THEN 2
                   WHEN coalesce(p.peak, 0.0) <= 0.22 THEN 3
                   WHEN coalesce(p.peak, 0.0) <= 0.45 THEN 4 ELSE 5 END AS INTEGER)
           AS Discretized_vasopressors
  FROM (SELECT stay_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
        FROM pressor_hour GROUP BY stay_id) g
  LEFT JOIN pressor_hour p ON g.stay_id = p.stay_id AND g.hour = p.hour)"""


def _with(*ctes: str) -> str:
    return "WITH " + "".join(ctes) + "\n"


_COHORT = _with(_CTE_COHORT)
_FEATURES = _with(_CTE_COHORT, _CTE_FEATURES)
_GRID = _with(_CTE_COHORT, _CTE_FEATURES, _CTE_GRID)
_ACTIONS = _with(_CTE_COHORT, _CTE_ACTIONS)

# Cohort -------------------------------------------------------------------------------

SEPSIS_COHORT = _COHORT + "SELECT * FROM cohort"

ANCHOR_WINDOWS = _COHORT + "SELECT stay_id, subject_id, onset, lo, hi FROM win"

COHORT_RULE_AUDIT = _COHORT + """SELECT stay_id, subject_id, short_stay, gapped,
  no_adult_admission, no_target_unit, not_first_episode, death_after_window, kept
FROM audit_kept"""

COHORT_FUNNEL_COUNTS = _COHORT + """SELECT rule, CAST(episodes AS BIGINT) AS episodes FROM (
  SELECT 'episodes' AS rule, count(*) AS episodes FROM audit_kept
  UNION ALL SELECT 'short_stay', count(*) FILTER (WHERE short_stay) FROM audit_kept
  UNION ALL SELECT 'gapped', count(*) FILTER (WHERE gapped) FROM audit_kept
  UNION ALL SELECT 'no_adult_admission', count(*) FILTER (WHERE no_adult_admission) FROM audit_kept
  UNION ALL SELECT 'no_target_unit', count(*) FILTER (WHERE no_target_unit) FROM audit_kept
  UNION ALL SELECT 'not_first_episode', count(*) FILTER (WHERE not_first_episode) FROM audit_kept
  UNION ALL SELECT 'death_after_window', count(*) FILTER (WHERE death_after_window) FROM audit_kept
  UNION ALL SELECT 'cohort', count(*) FILTER (WHERE kept) FROM audit_kept)"""

SHORT_STAYS = """SELECT stay_id, CAST(max(hr) - min(hr) AS INTEGER) AS span_hours,
  min(hr) AS first_hr, max(hr) AS last_hr
FROM stay_hours GROUP BY stay_id HAVING max(hr) - min(hr) < 12"""

WINDOW_READING_GAPS = _COHORT + """SELECT stay_id, CAST(count(*) AS BIGINT) AS readings,
  CASE WHEN count(*) > 1 THEN coalesce(max(g), 0) / 1e6 END AS max_gap_seconds,
  coalesce(max(g) > 21600000000, FALSE) AS gapped
FROM gap_rows GROUP BY stay_id"""

PATIENT_EPISODES = """SELECT subject_id, CAST(count(*) AS BIGINT) AS episodes,
  arg_min(stay_id, (suspected_infection_time, stay_id)) AS first_stay_id,
  min(suspected_infection_time) AS first_onset,
  arg_max(stay_id, (suspected_infection_time, -stay_id)) AS latest_stay_id,
  max(suspected_infection_time) AS latest_onset
FROM infection_onsets GROUP BY subject_id"""

MULTI_EPISODE_PATIENTS = """SELECT subject_id, CAST(count(*) AS BIGINT) AS episodes
FROM infection_onsets GROUP BY subject_id HAVING count(*) >= 2"""

COHORT_SIZE_COUNTS = _COHORT + """SELECT CAST(count(DISTINCT stay_id) AS BIGINT) AS stays,
  CAST(count(DISTINCT subject_id) AS BIGINT) AS patients FROM cohort"""

# Extracts -----------------------------------------------------------------------------

WINDOW_CHART_READINGS = _COHORT + "SELECT stay_id, charttime, itemid, valuenum FROM wcr"

WINDOW_INFUSIONS = _COHORT + "SELECT stay_id, itemid, starttime, endtime, amount FROM winf"

WINDOW_PRESSOR_DOSES = _COHORT + """SELECT stay_id, starttime, endtime,
  norepinephrine_equivalent_dose FROM wpd"""

WINDOW_READINGS_PER_STAY = _COHORT + """SELECT c.stay_id,
  CAST(count(w.stay_id) AS BIGINT) AS readings,
  CAST(count(DISTINCT w.itemid) AS BIGINT) AS items,
  min(w.charttime) AS first_time, max(w.charttime) AS last_time,
  CAST(count(w.valuenum) AS BIGINT) AS numeric_readings
FROM cohort c LEFT JOIN wcr w ON c.stay_id = w.stay_id GROUP BY c.stay_id"""

# Attributes ---------------------------------------------------------------------------

_ATTRS = """, attrs_raw AS (
  SELECT icu.stay_id, CAST(a.age AS DOUBLE) AS age, p.gender, p.dod
  FROM admission_ages a JOIN patient_info p ON a.subject_id = p.subject_id
  JOIN icu_stays icu ON icu.subject_id = a.subject_id AND icu.hadm_id = a.hadm_id
  WHERE icu.stay_id IN (SELECT stay_id FROM cohort)),
attrs AS (
  SELECT stay_id, age, gender, dod,
         CAST(dod IS NOT NULL AS INTEGER) AS dod_b,
         CAST(coalesce(gender = 'M', FALSE) AS INTEGER) AS gender_n,
         CASE WHEN max(age) OVER () > min(age) OVER ()
              THEN (age - min(age) OVER ()) / (max(age) OVER () - min(age) OVER ()) END AS age_n
  FROM attrs_raw)
"""

PATIENT_ATTRIBUTES = _COHORT[:-1] + _ATTRS + "SELECT * FROM attrs"

AGE_STANDARDIZED = _COHORT[:-1] + _ATTRS + """SELECT stay_id, age,
  CASE WHEN stddev_samp(age) OVER () > 0
       THEN (age - avg(age) OVER ()) / stddev_samp(age) OVER () END AS age_z
FROM attrs"""

COHORT_ATTRIBUTE_SUMMARY = _COHORT[:-1] + _ATTRS + """SELECT CAST(count(*) AS BIGINT) AS stays,
  avg(age) AS age_mean, CASE WHEN count(age) >= 2 THEN stddev_samp(age) END AS age_sd,
  min(age) AS age_min, max(age) AS age_max,
  CAST(count(*) FILTER (WHERE gender_n = 1) AS BIGINT) AS men,
  CAST(count(*) FILTER (WHERE dod_b = 1) AS BIGINT) AS deaths
FROM attrs"""

# State features -----------------------------------------------------------------------

ITEM_COVERAGE = _FEATURES + "SELECT itemid, abbr, ordinal, stays, share FROM coverage"

COVERED_ITEMS = _FEATURES + "SELECT itemid, abbr, ordinal, stays, share FROM covered"

ITEM_VALUE_STATS = _FEATURES + """SELECT w.itemid, s.abbr, CAST(count(w.valuenum) AS BIGINT) AS n,
  avg(w.valuenum) AS mean,
  CASE WHEN count(w.valuenum) >= 2 THEN stddev_samp(w.valuenum) END AS sd,
  min(w.valuenum) AS min, max(w.valuenum) AS max
FROM wcr w JOIN state_items s ON w.itemid = s.itemid GROUP BY w.itemid, s.abbr"""

LOG_SCALED_READINGS = _FEATURES + """SELECT w.stay_id, w.charttime, w.itemid, s.abbr,
  CASE WHEN s.abbr IN ('SpO2', 'BUN', 'Creatinine_serum', 'Creatinine_wholeblood',
                       'TotalBilirubin', 'DirectBilirubin', 'INR')
       THEN CASE WHEN w.valuenum + 0.1 > 0 THEN ln(w.valuenum + 0.1) END
       ELSE w.valuenum END AS value
FROM wcr w JOIN state_items s ON w.itemid = s.itemid"""

STATE_ITEM_SCALES = _FEATURES + """SELECT c.itemid, c.abbr, c.ordinal,
  c.abbr IN ('SpO2', 'BUN', 'Creatinine_serum', 'Creatinine_wholeblood',
             'TotalBilirubin', 'DirectBilirubin', 'INR') AS log_scaled,
  s.x_min, s.x_max
FROM covered c LEFT JOIN scales s ON c.itemid = s.itemid"""

SCALED_STATE_READINGS = _FEATURES + "SELECT stay_id, charttime, itemid, abbr, value FROM ssr"

ON_HOUR_READING_SHARE = _FEATURES + """SELECT w.itemid, s.abbr, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE w.charttime = date_trunc('hour', w.charttime)) AS BIGINT) AS on_hour,
  count(*) FILTER (WHERE w.charttime = date_trunc('hour', w.charttime)) / count(*) AS share
FROM wcr w JOIN state_items s ON w.itemid = s.itemid GROUP BY w.itemid, s.abbr"""

# Hourly states ------------------------------------------------------------------------

ON_HOUR_SAMPLES = _GRID + "SELECT stay_id, itemid, abbr, hour, value FROM onhour"

HOURLY_MEAN_SAMPLES = _GRID + """SELECT g.stay_id, g.itemid, g.abbr, g.hour, avg(r.value) AS value
FROM grid g LEFT JOIN ssr r ON g.stay_id = r.stay_id AND g.itemid = r.itemid
  AND r.charttime >= g.hour AND r.charttime < g.hour + INTERVAL 1 HOUR
GROUP BY g.stay_id, g.itemid, g.abbr, g.hour"""

HOURLY_AS_OF_VALUES = _GRID + """, per_time AS (
  SELECT stay_id, itemid, charttime, avg(value) AS v FROM ssr
  WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.stay_id, g.itemid, g.abbr, g.hour, arg_max(p.v, p.charttime) AS value
FROM grid g LEFT JOIN per_time p ON g.stay_id = p.stay_id AND g.itemid = p.itemid
  AND p.charttime <= g.hour
GROUP BY g.stay_id, g.itemid, g.abbr, g.hour"""

HOURLY_FORWARD_FILLED_VALUES = _GRID + """SELECT stay_id, itemid, abbr, hour,
  last_value(value IGNORE NULLS) OVER (PARTITION BY stay_id, itemid ORDER BY hour
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM onhour"""

INTERPOLATED_HOURLY_VALUES = _GRID + "SELECT stay_id, itemid, abbr, hour, value FROM interp"

PANEL_ROW_HOURS = _GRID + "SELECT stay_id, hour, first_ordinal, features FROM row_hours"

STAY_MEAN_IMPUTED_VALUES = _GRID + """SELECT pi.stay_id, pi.hour, pi.itemid, pi.abbr,
  coalesce(i.value, m.m) AS value
FROM panel_items pi
LEFT JOIN interp i ON pi.stay_id = i.stay_id AND pi.itemid = i.itemid AND pi.hour = i.hour
LEFT JOIN stay_means m ON pi.stay_id = m.stay_id AND pi.itemid = m.itemid"""

ORDERED_IMPUTED_VALUES = _GRID + """SELECT pi.stay_id, pi.hour, pi.itemid, pi.abbr,
  coalesce(i.value, CASE WHEN pi.first_ordinal <= pi.ordinal THEN m.m END) AS value
FROM panel_items pi
LEFT JOIN interp i ON pi.stay_id = i.stay_id AND pi.itemid = i.itemid AND pi.hour = i.hour
LEFT JOIN stay_means m ON pi.stay_id = m.stay_id AND pi.itemid = m.itemid"""

TEMPERATURE_UNIT_MERGE = _GRID + """SELECT stay_id, hour,
  coalesce(max(value) FILTER (WHERE abbr = 'TemperatureF'),
           max(value) FILTER (WHERE abbr = 'TemperatureC') * 9.0 / 5.0 + 32.0) AS TemperatureF,
  (max(value) FILTER (WHERE abbr = 'TemperatureF')) IS NULL
    AND (max(value) FILTER (WHERE abbr = 'TemperatureC')) IS NOT NULL AS from_celsius
FROM interp WHERE abbr IN ('TemperatureF', 'TemperatureC') GROUP BY stay_id, hour"""

PANEL_FEATURE_VECTORS = _GRID[:-1] + _ATTRS + """, ordered AS (
  SELECT pi.stay_id, pi.hour, pi.abbr, pi.ordinal,
         coalesce(i.value, CASE WHEN pi.first_ordinal <= pi.ordinal THEN m.m END) AS value
  FROM panel_items pi
  LEFT JOIN interp i ON pi.stay_id = i.stay_id AND pi.itemid = i.itemid AND pi.hour = i.hour
  LEFT JOIN stay_means m ON pi.stay_id = m.stay_id AND pi.itemid = m.itemid)
SELECT o.stay_id, o.hour,
  list_concat(list(coalesce(o.value, CASE WHEN o.abbr = 'TemperatureF'
                     AND (SELECT count(*) FROM covered WHERE abbr = 'PH_A') > 0
                     THEN c.value * 9.0 / 5.0 + 32.0 END, 0.0) ORDER BY o.ordinal)
                FILTER (WHERE o.abbr <> 'TemperatureC'),
              [coalesce(CAST(a.gender_n AS DOUBLE), 0.0), coalesce(a.age_n, 0.0)]) AS features
FROM ordered o LEFT JOIN attrs a ON o.stay_id = a.stay_id
LEFT JOIN ordered c ON c.stay_id = o.stay_id AND c.hour = o.hour AND c.abbr = 'TemperatureC'
GROUP BY o.stay_id, o.hour, a.gender_n, a.age_n"""

_PANEL_ORDERED = """, ordered AS (
  SELECT pi.stay_id, pi.hour, pi.abbr,
         coalesce(i.value, CASE WHEN pi.first_ordinal <= pi.ordinal THEN m.m END) AS value
  FROM panel_items pi
  LEFT JOIN interp i ON pi.stay_id = i.stay_id AND pi.itemid = i.itemid AND pi.hour = i.hour
  LEFT JOIN stay_means m ON pi.stay_id = m.stay_id AND pi.itemid = m.itemid),
unit_merge AS (SELECT count(*) > 0 AS merge_on FROM covered WHERE abbr = 'PH_A'),
temp_f AS (
  SELECT stay_id, hour, 'TemperatureF' AS abbr,
         CASE WHEN (SELECT merge_on FROM unit_merge)
              THEN coalesce(max(value) FILTER (WHERE abbr = 'TemperatureF'),
                            max(value) FILTER (WHERE abbr = 'TemperatureC') * 9.0 / 5.0 + 32.0)
              ELSE max(value) FILTER (WHERE abbr = 'TemperatureF') END AS value
  FROM ordered WHERE abbr IN ('TemperatureF', 'TemperatureC')
  GROUP BY stay_id, hour
  HAVING (SELECT count(*) FROM covered WHERE abbr IN ('TemperatureF', 'PH_A')) > 0),
merged AS (
  SELECT stay_id, hour, abbr, value FROM ordered
  WHERE abbr NOT IN ('TemperatureF', 'TemperatureC')
  UNION ALL SELECT stay_id, hour, abbr, value FROM temp_f
  UNION ALL SELECT stay_id, hour, abbr, value FROM ordered
  WHERE abbr = 'TemperatureC' AND NOT (SELECT merge_on FROM unit_merge))
"""

HOURLY_STATE_PANEL = _GRID[:-1] + _PANEL_ORDERED + """SELECT hour AS chartdatetime, * EXCLUDE (hour)
FROM (PIVOT merged ON abbr USING first(value) GROUP BY stay_id, hour)"""

PANEL_WITH_ATTRIBUTES = _GRID[:-1] + _ATTRS[:-1] + _PANEL_ORDERED + """SELECT p.hour AS chartdatetime,
  p.* EXCLUDE (hour), a.age, a.gender, a.dod, a.dod_b, a.gender_n, a.age_n
FROM (PIVOT merged ON abbr USING first(value) GROUP BY stay_id, hour) p
LEFT JOIN attrs a ON p.stay_id = a.stay_id"""

# Actions ------------------------------------------------------------------------------

FLUID_INTERVAL_RATES = _ACTIONS + """SELECT stay_id, abbr, starttime, endtime, amount, duration,
  value_per_minute FROM fluid_rates"""

PRESSOR_INTERVAL_DURATIONS = _COHORT + """SELECT stay_id, starttime, endtime,
  norepinephrine_equivalent_dose, (epoch_us(endtime) - epoch_us(starttime)) / 6e7 AS duration
FROM wpd"""

HOURLY_FLUID_VOLUMES = _ACTIONS + """SELECT stay_id, abbr, hour, volume FROM fluid_hour_vol
WHERE volume IS NOT NULL"""

HOURLY_FLUID_VOLUMES_EXACT = _ACTIONS + """, src AS (
  SELECT stay_id, abbr, amount, epoch_us(starttime) AS s, epoch_us(endtime) AS e
  FROM fluid_rates WHERE amount IS NOT NULL AND duration > 0),
parts AS (
  SELECT stay_id, abbr, amount, s, e,
         unnest(generate_series(s // 3600000000, (e - 1) // 3600000000)) AS h
  FROM src),
shares AS (
  SELECT stay_id, abbr, make_timestamp(h * 3600000000) AS hour,
         amount * ((least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000)) / 1e6)
           / ((e - s) / 1e6) AS share
  FROM parts)
SELECT stay_id, abbr, hour, sum(share) AS volume FROM shares WHERE share > 0
GROUP BY stay_id, abbr, hour"""

HOURLY_PEAK_PRESSOR_RATES = _ACTIONS + """SELECT stay_id, hour, max(dose) AS peak_dose,
  CAST(count(*) AS BIGINT) AS ticks
FROM pressor_ticks WHERE dose IS NOT NULL GROUP BY stay_id, hour"""

HOURLY_PRESSOR_ACTIONS = _ACTIONS + """SELECT stay_id, starttime, norepinephrine_equivalent_dose,
  Discretized_vasopressors FROM pressor_actions"""

HOURLY_FLUID_ACTIONS = _ACTIONS + """SELECT starttime, "Dextrose_5%_per_hour", "NaCl_0_9%_per_hour",
  IV_fluid_bolus_per_hour, Discretized_IV_fluid_bolus, stay_id FROM fluid_actions"""

ACTION_SERIES_COVERAGE = _ACTIONS + """SELECT CAST(count(*) AS BIGINT) AS cohort_stays,
  CAST(count(*) FILTER (WHERE stay_id IN (SELECT stay_id FROM fluid_actions)) AS BIGINT)
    AS with_fluid_series,
  CAST(count(*) FILTER (WHERE stay_id NOT IN (SELECT stay_id FROM fluid_actions)) AS BIGINT)
    AS without_fluid_series,
  CAST(count(*) FILTER (WHERE stay_id IN (SELECT stay_id FROM pressor_actions)) AS BIGINT)
    AS with_pressor_series,
  CAST(count(*) FILTER (WHERE stay_id NOT IN (SELECT stay_id FROM pressor_actions)) AS BIGINT)
    AS without_pressor_series
FROM cohort"""

DOSE_LEVEL_COUNTS = _ACTIONS + """, levels AS (
  SELECT a.action, CAST(l.level AS INTEGER) AS level
  FROM (VALUES ('fluid'), ('vasopressor')) a(action), range(1, 6) l(level)),
rows_ AS (
  SELECT 'fluid' AS action, Discretized_IV_fluid_bolus AS level, stay_id FROM fluid_actions
  UNION ALL
  SELECT 'vasopressor', Discretized_vasopressors, stay_id FROM pressor_actions)
SELECT l.action, l.level, CAST(count(r.stay_id) AS BIGINT) AS hours,
  CAST(count(DISTINCT r.stay_id) AS BIGINT) AS stays
FROM levels l LEFT JOIN rows_ r ON l.action = r.action AND l.level = r.level
GROUP BY l.action, l.level"""

STAY_ACTION_SUMMARY = _ACTIONS + """SELECT c.stay_id,
  coalesce((SELECT sum(f.amount) FROM fluid_rates f WHERE f.stay_id = c.stay_id), 0.0) AS fluid_ml,
  CAST((SELECT count(*) FROM pressor_actions p WHERE p.stay_id = c.stay_id
        AND p.norepinephrine_equivalent_dose > 0) AS BIGINT) AS pressor_hours,
  (SELECT max(p.norepinephrine_equivalent_dose) FROM pressor_actions p
   WHERE p.stay_id = c.stay_id) AS peak_dose,
  (SELECT max(f.Discretized_IV_fluid_bolus) FROM fluid_actions f
   WHERE f.stay_id = c.stay_id) AS max_fluid_level
FROM cohort c"""

# Reports ------------------------------------------------------------------------------

DRUG_USAGE_RANKING = _COHORT + """, drugs AS (
  SELECT itemid, abbr FROM action_items
  WHERE NOT contains(abbr, 'NaCl_0_9%') AND NOT contains(abbr, 'Dextrose_5%')),
counts AS (
  SELECT d.abbr, CAST(count(w.itemid) AS BIGINT) AS rows
  FROM drugs d LEFT JOIN winf w ON d.itemid = w.itemid GROUP BY d.abbr),
drug_ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, abbr) AS INTEGER) AS rank, abbr, rows,
         sum(rows) OVER (ORDER BY rows DESC, abbr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum,
         sum(rows) OVER () AS total
  FROM counts)
SELECT rank, abbr, rows,
  CASE WHEN total > 0 THEN round_even(100.0 * rows / total, 2) END AS percentage,
  CASE WHEN total > 0 THEN round_even(100.0 * cum / total, 2) END AS running_percentage
FROM drug_ranked
UNION ALL
SELECT NULL, 'Total', CAST(coalesce(sum(rows), 0) AS BIGINT), 100.0, 100.0 FROM counts"""

TOP_VASOACTIVE_DRUGS = ("SELECT rank, abbr, rows, running_percentage FROM ("
                        + DRUG_USAGE_RANKING + ") t WHERE rank IS NOT NULL AND rank <= 5")

ITEM_CATALOG_SEARCH = """SELECT p.pattern, c.itemid, c.label, c.category, c.linksto
FROM (VALUES ('Saline'), ('Dextrose'), ('NaCl')) p(pattern), item_catalog c
WHERE coalesce(contains(c.label, p.pattern), FALSE)
   OR coalesce(contains(c.category, p.pattern), FALSE)"""

ITEM_PATTERN_COUNTS = """SELECT s.pattern, s.itemid, s.label,
  CAST(coalesce(n.rows, 0) AS BIGINT) AS rows
FROM (""" + ITEM_CATALOG_SEARCH + """) s
LEFT JOIN (SELECT itemid, count(*) AS rows FROM infusions GROUP BY itemid) n
ON s.itemid = n.itemid"""

ITEM_ROW_COUNTS = """SELECT r.source, r.itemid, c.label, CAST(r.rows AS BIGINT) AS rows FROM (
  SELECT 'chart_readings' AS source, itemid, count(*) AS rows FROM chart_readings GROUP BY itemid
  UNION ALL
  SELECT 'infusions', itemid, count(*) FROM infusions GROUP BY itemid) r
LEFT JOIN item_catalog c ON r.itemid = c.itemid"""

ITEM_DICTIONARY_LOAD = "SELECT list_name, ordinal, itemid, abbr FROM item_labels"

READING_BATCHES_APPEND = """SELECT stay_id, charttime, itemid,
  CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS valuenum
FROM chart_readings WHERE itemid IN (SELECT itemid FROM item_labels WHERE list_name = 'state')"""

SCALED_READINGS_ITEM_EXPORT = _FEATURES + "SELECT abbr, stay_id, charttime, value FROM ssr"

ITEM_EXPORT_RELOAD = SCALED_READINGS_ITEM_EXPORT

TRAJECTORY_BUILD_RUN = _with(_CTE_COHORT, _CTE_FEATURES, _CTE_ACTIONS)[:-1] + _ATTRS + """
SELECT output, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'sepsis_cohort' AS output, (SELECT count(*) FROM cohort) AS rows
  UNION ALL SELECT 'window_chart_readings', (SELECT count(*) FROM wcr)
  UNION ALL SELECT 'window_infusions', (SELECT count(*) FROM winf)
  UNION ALL SELECT 'window_pressor_doses', (SELECT count(*) FROM wpd)
  UNION ALL SELECT 'patient_attributes', (SELECT count(*) FROM attrs)
  UNION ALL SELECT 'scaled_state_readings', (SELECT count(*) FROM ssr)
  UNION ALL SELECT 'fluid_interval_rates', (SELECT count(*) FROM fluid_rates)
  UNION ALL SELECT 'pressor_interval_durations', (SELECT count(*) FROM wpd)
  UNION ALL SELECT 'hourly_fluid_actions', (SELECT count(*) FROM fluid_actions)
  UNION ALL SELECT 'hourly_pressor_actions', (SELECT count(*) FROM pressor_actions))"""

# Streaming jobs end equal to their batch counterparts.
STREAM_WINDOW_READINGS = WINDOW_CHART_READINGS
STREAM_HOURLY_PRESSOR_PEAKS = HOURLY_PEAK_PRESSOR_RATES
STREAM_HOURLY_FLUID_VOLUMES = HOURLY_FLUID_VOLUMES
STREAM_ITEM_COVERAGE = ITEM_COVERAGE

# Every reference query by job name.
REFERENCE_SQL: dict[str, str] = {
    name.lower(): value for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and isinstance(value, str)
}
