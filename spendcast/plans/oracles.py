"""Reference SQL of the jobs, for DuckDB over the input tables registered as views.

Each statement restates what a job returns in plain SQL, independently of the Spark
code, so tests can compare the two on the same tables. Shared steps are common table
expressions assembled from the small builders below.
"""

from __future__ import annotations

# Leading or trailing Unicode white space, as the cleaning expressions define it.
_WS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')"
_KEYS = "property_name, cost_center_name, category_standard, item_name_standard"
_TEXT = ["category", "category_id", "property_name", "item_name", "stand_name",
         "cost_center_name", "cost_center"]
_RAW = ["entry_id", "booking_date", "gross_amount"] + _TEXT + ["loaded_at"]


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(c: str) -> str:
    return f"(CASE WHEN {_trim(c)} IN {_TOKENS} THEN NULL ELSE {_trim(c)} END)"


def _norm(c: str) -> str:
    return f"lower({_clean(c)})"


def _parse_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END)")


def _week_end(d: str) -> str:
    return f"CAST({d} + CAST((7 - isodow({d})) % 7 AS INTEGER) AS DATE)"


def _last_sunday(d: str) -> str:
    return f"CAST(last_day({d}) - CAST(isodow(last_day({d})) % 7 AS INTEGER) AS DATE)"


_TYPED_TEXT = ",\n       ".join(
    (f"{_norm(c)} AS item_name_0" if c == "item_name" else f"{_clean(c)} AS {c}") for c in _TEXT)
_RAW_COLS = ", ".join(f"{c} AS raw_{c}" for c in _RAW)

CURATION_CTES = f"""
corr AS (
  SELECT {_norm('wrong_name')} AS wrong_name, min({_norm('right_name')}) AS right_name
  FROM item_corrections WHERE {_norm('wrong_name')} IS NOT NULL GROUP BY 1),
typed_0 AS (
  SELECT entry_id, {_clean('booking_date')} AS date_text, gross_amount,
       {_TYPED_TEXT},
       loaded_at, {_RAW_COLS}
  FROM bookings),
typed_raw AS (
  SELECT t.*,
         CASE WHEN c.wrong_name IS NOT NULL THEN c.right_name ELSE t.item_name_0 END AS item_name,
         {_parse_date('t.date_text')} AS booking_date
  FROM typed_0 t LEFT JOIN corr c ON t.item_name_0 = c.wrong_name),
typed AS (
  SELECT entry_id, booking_date,
         CASE WHEN date_text IS NULL THEN 'missing' WHEN booking_date IS NULL THEN 'bad'
              ELSE 'ok' END AS date_status,
         gross_amount, category, category_id, property_name, item_name, stand_name,
         cost_center_name, cost_center, loaded_at,
         {", ".join("raw_" + c for c in _RAW)}
  FROM typed_raw),
active AS (
  SELECT DISTINCT {_norm('item_name')} AS item_name,
         {_norm('item_name_standard')} AS item_name_standard,
         {_clean('category_standard')} AS category_standard,
         regexp_replace({_clean('category_id_standard')}, '^(\\d+)\\.0$', '\\1')
           AS category_id_standard
  FROM item_mapping
  WHERE coalesce(try_cast({_clean('remove_flag')} AS DOUBLE) = 0, false)),
allowed_ids AS (
  SELECT DISTINCT {_clean('category_id')} AS category_id FROM categories
  WHERE {_clean('category_id')} IS NOT NULL),
allowed AS (
  SELECT * FROM active WHERE category_id_standard IN (SELECT category_id FROM allowed_ids)),
curated AS (
  SELECT t.entry_id, t.booking_date, t.gross_amount, t.category, t.category_id,
         t.property_name, t.item_name, t.stand_name, t.cost_center_name, t.cost_center,
         t.loaded_at, a.category_standard, a.item_name_standard, a.category_id_standard
  FROM typed t JOIN allowed a ON t.item_name IS NOT DISTINCT FROM a.item_name
  WHERE t.date_status = 'ok'),
daily AS (
  SELECT {_KEYS}, booking_date,
         CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(18,2)) AS gross_amount
  FROM curated GROUP BY ALL),
cutoff AS (
  SELECT max(booking_date) AS latest_date, last_day(max(booking_date)) AS cutoff FROM curated),
profile_0 AS (
  SELECT {_KEYS}, count(*) AS no_of_days,
         count(DISTINCT isoyear(booking_date) * 100 + week(booking_date)) AS no_of_weeks,
         count(DISTINCT date_trunc('month', booking_date)) AS no_of_months,
         min(booking_date) AS first_date, max(booking_date) AS last_date
  FROM daily GROUP BY ALL),
profile AS (
  SELECT p.*, m.latest_date,
         CAST((year(m.latest_date) * 12 + month(m.latest_date))
              - (year(p.last_date) * 12 + month(p.last_date)) AS INTEGER) AS months_difference
  FROM profile_0 p CROSS JOIN (SELECT max(last_date) AS latest_date FROM profile_0) m),
flags AS (
  SELECT {_KEYS}, no_of_days, months_difference,
         (no_of_days >= 11 AND months_difference < 4) AS selected,
         (no_of_days < 21 OR months_difference >= 4) AS unselected
  FROM profile),
selected_profile AS (
  SELECT p.* FROM profile p JOIN flags f
    ON p.property_name IS NOT DISTINCT FROM f.property_name
   AND p.cost_center_name IS NOT DISTINCT FROM f.cost_center_name
   AND p.category_standard IS NOT DISTINCT FROM f.category_standard
   AND p.item_name_standard IS NOT DISTINCT FROM f.item_name_standard
  WHERE f.selected),
gap_filled AS (
  SELECT s.property_name, s.cost_center_name, s.category_standard, s.item_name_standard,
         CAST(g.d AS DATE) AS booking_date,
         CAST(coalesce(dl.gross_amount, 0) AS DECIMAL(18,2)) AS gross_amount,
         s.first_date
  FROM selected_profile s CROSS JOIN cutoff c
  CROSS JOIN LATERAL generate_series(s.first_date, c.cutoff, INTERVAL 1 DAY) g(d)
  LEFT JOIN daily dl
    ON dl.property_name IS NOT DISTINCT FROM s.property_name
   AND dl.cost_center_name IS NOT DISTINCT FROM s.cost_center_name
   AND dl.category_standard IS NOT DISTINCT FROM s.category_standard
   AND dl.item_name_standard IS NOT DISTINCT FROM s.item_name_standard
   AND dl.booking_date = CAST(g.d AS DATE)),
weekly AS (
  SELECT {_KEYS}, last_day(booking_date) AS source_month,
         CASE WHEN date_trunc('month', booking_date) = date_trunc('month', first_date)
                   AND first_date > {_last_sunday('first_date')}
              THEN {_week_end('booking_date')}
              ELSE least({_week_end('booking_date')}, {_last_sunday('booking_date')}) END
           AS week_date,
         gross_amount
  FROM gap_filled),
weekly_sums AS (
  SELECT {_KEYS}, source_month, week_date AS booking_date,
         CAST(sum(gross_amount) AS DECIMAL(18,2)) AS gross_amount
  FROM weekly GROUP BY ALL)
"""


def _with(body: str) -> str:
    return f"WITH {CURATION_CTES.strip()}\n{body.strip()}\n"


TYPED_BOOKINGS_SQL = _with("""
SELECT entry_id, booking_date, date_status, gross_amount, category, category_id,
       property_name, item_name, stand_name, cost_center_name, cost_center, loaded_at
FROM typed""")

ACTIVE_ITEM_MAPPING_SQL = _with("SELECT * FROM active")

CURATED_BOOKINGS_SQL = _with("SELECT * FROM curated")

REJECTED_BOOKINGS_SQL = _with(f"""
SELECT {", ".join(f"t.raw_{c} AS {c}" for c in _RAW)},
       CASE WHEN t.date_status = 'missing' THEN 'missing_date'
            WHEN t.date_status = 'bad' THEN 'bad_date'
            WHEN s.n_active IS NULL THEN 'unmapped_item'
            ELSE 'category_not_allowed' END AS reason
FROM typed t
LEFT JOIN (SELECT item_name, count(*) AS n_active,
                  count(*) FILTER (WHERE category_id_standard IN
                                   (SELECT category_id FROM allowed_ids)) AS n_allowed
           FROM active GROUP BY item_name) s
  ON t.item_name IS NOT DISTINCT FROM s.item_name
WHERE t.date_status <> 'ok' OR s.n_active IS NULL OR s.n_allowed = 0""")

DAILY_SERIES_TOTALS_SQL = _with("SELECT * FROM daily")

SPEND_CUTOFF_SQL = _with("SELECT latest_date, cutoff FROM cutoff")

SERIES_ACTIVITY_PROFILE_SQL = _with("SELECT * FROM profile")

SERIES_ELIGIBILITY_SQL = _with("SELECT * FROM flags")

GAP_FILLED_DAILY_SQL = _with(f"SELECT {_KEYS}, booking_date, gross_amount FROM gap_filled")

MONTH_ALIGNED_WEEKLY_SQL = _with("SELECT * FROM weekly_sums")

MONTHLY_ACTIVE_SPEND_SQL = _with(f"""
SELECT {_KEYS}, last_day(booking_date) AS booking_date,
       CAST(sum(gross_amount) AS DECIMAL(18,2)) AS gross_amount
FROM gap_filled GROUP BY ALL""")

MONTHLY_SPEND_BY_CATEGORY_SQL = _with("""
SELECT property_name, category_standard, last_day(booking_date) AS booking_month,
       CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(18,2)) AS gross_amount,
       count(*) AS rows
FROM curated GROUP BY ALL""")

SERIES_LABEL_SQL = _with(f"""
SELECT DISTINCT {_KEYS},
       concat_ws('__', coalesce(property_name, 'nan'), coalesce(cost_center_name, 'nan'),
                 coalesce(category_standard, 'nan'), coalesce(item_name_standard, 'nan'))
         AS series_id
FROM curated""")

# Least-squares line per weekly series, evaluated at the distinct weekly dates and the 52
# Sundays after the last; negatives are repaired before the monthly sums. Series without
# negatives in their vector (the common case) are checked exactly by this statement.
LINEAR_TREND_FORECAST_SQL = _with(f"""
, fit AS (
  SELECT {_KEYS}, regr_slope(CAST(gross_amount AS DOUBLE), epoch(booking_date) / 86400.0) AS b,
         regr_intercept(CAST(gross_amount AS DOUBLE), epoch(booking_date) / 86400.0) AS a,
         max(booking_date) AS last_date
  FROM weekly_sums GROUP BY ALL HAVING count(DISTINCT booking_date) >= 2),
future AS (
  SELECT f.*, CAST(f.last_date + INTERVAL (7 * s.n) DAY AS DATE) AS booking_date
  FROM fit f CROSS JOIN range(1, 53) s(n))
SELECT concat_ws('__', coalesce(property_name, 'nan'), coalesce(cost_center_name, 'nan'),
                 coalesce(category_standard, 'nan'), coalesce(item_name_standard, 'nan'))
         AS series_id,
       {_KEYS}, last_day(booking_date) AS booking_date,
       greatest(0.0, sum(a + b * (epoch(booking_date) / 86400.0))) AS predicted,
       'linear_trend' AS model
FROM future GROUP BY ALL""")


def _series_label_sql(prefix: str = "") -> str:
    cols = ["property_name", "cost_center_name", "category_standard", "item_name_standard"]
    return "concat_ws('__', " + ", ".join(f"coalesce({prefix}{c}, 'nan')" for c in cols) + ")"


_SAME_SERIES = " AND ".join(f"{{a}}.{c} IS NOT DISTINCT FROM {{b}}.{c}" for c in
                            ["property_name", "cost_center_name", "category_standard",
                             "item_name_standard"])


def _same(a: str, b: str) -> str:
    return _SAME_SERIES.format(a=a, b=b)


AMBIGUOUS_ITEM_MAPPINGS_SQL = _with("""
SELECT a.item_name, count(*) AS n_mappings,
       list_sort(list_distinct(list(a.item_name_standard) FILTER (WHERE a.item_name_standard
                                                                  IS NOT NULL)))
         AS item_names_standard,
       coalesce(any_value(b.n), 0) AS booking_rows
FROM allowed a
LEFT JOIN (SELECT item_name, count(*) AS n FROM typed WHERE date_status = 'ok'
           GROUP BY item_name) b ON a.item_name IS NOT DISTINCT FROM b.item_name
GROUP BY a.item_name HAVING count(*) > 1""")

UNMAPPED_ITEM_SPEND_SQL = _with("""
SELECT item_name, count(*) AS booking_rows,
       CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(18,2)) AS gross_amount,
       min(booking_date) AS first_date, max(booking_date) AS last_date
FROM typed
WHERE date_status = 'ok' AND item_name IS NOT NULL
  AND item_name NOT IN (SELECT item_name FROM active WHERE item_name IS NOT NULL)
GROUP BY item_name""")

BAD_BOOKING_DATES_SQL = _with("""
SELECT date_text AS booking_date_text, count(*) AS rows
FROM typed_raw WHERE date_text IS NOT NULL AND booking_date IS NULL GROUP BY 1""")

ITEM_NAME_VARIANTS_SQL = f"""
SELECT {_norm('item_name')} AS item_name, count(DISTINCT item_name) AS spellings,
       count(*) AS rows
FROM bookings WHERE {_norm('item_name')} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT item_name) >= 2
"""

LATEST_BOOKING_VERSIONS_SQL = """
SELECT DISTINCT b.* FROM bookings b
JOIN (SELECT entry_id, max(loaded_at) AS m FROM bookings GROUP BY entry_id) l
  ON b.entry_id = l.entry_id AND b.loaded_at = l.m
"""

DUPLICATE_BOOKING_REPORT_SQL = """
SELECT entry_id, count(*) AS rows, count(DISTINCT loaded_at) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (count(DISTINCT gross_amount) + max(CASE WHEN gross_amount IS NULL THEN 1 ELSE 0 END))
         > 1 AS amount_changed
FROM bookings GROUP BY entry_id HAVING count(*) >= 2
"""

STRICT_CURATE_BOOKINGS_SQL = _with("""
SELECT c.* FROM curated c
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.item_name IS NOT DISTINCT FROM c.item_name
                  GROUP BY a.item_name HAVING count(*) >= 2)""")

MAPPING_COVERAGE_BY_PROPERTY_SQL = _with(f"""
, rejected AS ({REJECTED_BOOKINGS_SQL[REJECTED_BOOKINGS_SQL.index('SELECT t.raw_entry_id'):]}),
both_ AS (
  SELECT property_name, gross_amount, 'booked' AS kind FROM typed
  UNION ALL SELECT property_name, gross_amount, 'curated' FROM curated
  UNION ALL SELECT {_clean('property_name')}, gross_amount, 'rejected' FROM rejected)
SELECT property_name,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE kind = 'booked'), 0) AS DECIMAL(18,2))
         AS booked_amount,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE kind = 'curated'), 0) AS DECIMAL(18,2))
         AS curated_amount,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE kind = 'rejected'), 0) AS DECIMAL(18,2))
         AS rejected_amount
FROM both_ GROUP BY property_name""")

_SERIES_MONTHS = f"""
, months AS (
  SELECT p.property_name, p.cost_center_name, p.category_standard, p.item_name_standard,
         last_day(CAST(m.d AS DATE)) AS booking_date
  FROM profile p CROSS JOIN cutoff c
  CROSS JOIN LATERAL generate_series(date_trunc('month', p.first_date),
                                     date_trunc('month', c.cutoff), INTERVAL 1 MONTH) m(d)),
sums AS (SELECT {_KEYS}, last_day(booking_date) AS booking_date, sum(gross_amount) AS s
         FROM daily GROUP BY ALL)"""

MONTHLY_SERIES_TOTALS_SQL = _with(f"""
{_SERIES_MONTHS}
SELECT m.*, CAST(coalesce(s.s, 0) AS DECIMAL(18,2)) AS gross_amount
FROM months m LEFT JOIN sums s ON {_same('m', 's')} AND m.booking_date = s.booking_date""")

UNSELECTED_SERIES_DAILY_SQL = _with(f"""
SELECT d.* FROM daily d JOIN flags f ON {_same('d', 'f')} WHERE f.unselected""")

OWN_MONTH_WEEKLY_SQL = _with(f"""
SELECT {_KEYS}, least({_week_end('booking_date')}, {_last_sunday('booking_date')})
         AS booking_date,
       CAST(sum(gross_amount) AS DECIMAL(18,2)) AS gross_amount
FROM gap_filled GROUP BY ALL""")

WEEK_OF_MONTH_CALENDAR_SQL = _with(f"""
, days AS (
  SELECT CAST(g.d AS DATE) AS booking_date
  FROM (SELECT min(booking_date) AS f FROM curated) a CROSS JOIN cutoff c
  CROSS JOIN LATERAL generate_series(a.f, c.cutoff, INTERVAL 1 DAY) g(d)),
w AS (
  SELECT booking_date,
         CAST(ceil((day(booking_date) + isodow(date_trunc('month', booking_date)) - 1) / 7.0)
              AS INTEGER) AS week_of_month
  FROM days)
SELECT booking_date, week_of_month,
       CAST({_week_end("CAST(date_trunc('month', booking_date) AS DATE)")}
            + INTERVAL (7 * (week_of_month - 1)) DAY AS DATE) AS week_sunday,
       {_last_sunday('booking_date')} AS last_sunday, last_day(booking_date) AS month_end
FROM w""")

FORECAST_CALENDAR_SQL = _with(f"""
, last_dates AS (SELECT {_KEYS}, max(booking_date) AS last_date FROM weekly_sums GROUP BY ALL)
SELECT DISTINCT {_KEYS}, booking_date, 0 AS step FROM weekly_sums
UNION ALL
SELECT {_KEYS}, CAST(last_date + INTERVAL (7 * s.n) DAY AS DATE), CAST(s.n AS INTEGER)
FROM last_dates CROSS JOIN range(1, 53) s(n)""")

SPLIT_SERIES_LABEL_SQL = _with(f"""
, labels AS (SELECT DISTINCT {_series_label_sql()} AS series_id FROM curated)
SELECT series_id,
       regexp_extract(series_id, '^(.*?)__(.*?)__(.*?)__(.*)$', 1) AS property_name,
       regexp_extract(series_id, '^(.*?)__(.*?)__(.*?)__(.*)$', 2) AS cost_center_name,
       regexp_extract(series_id, '^(.*?)__(.*?)__(.*?)__(.*)$', 3) AS category_standard,
       regexp_extract(series_id, '^(.*?)__(.*?)__(.*?)__(.*)$', 4) AS item_name_standard
FROM labels""")

_FIT_COUNTS = f"""
, dates AS (SELECT {_KEYS}, count(DISTINCT booking_date) AS n FROM weekly_sums GROUP BY ALL)"""

FORECAST_FAILURES_SQL = _with(f"""
{_FIT_COUNTS}
SELECT {_series_label_sql()} AS series_id, {_KEYS}, 'linear_trend' AS model
FROM dates WHERE n < 2""")

FORECAST_MONTHLY_ACTUALS_SQL = _with(f"""
{_FIT_COUNTS}
SELECT {_series_label_sql('w.')} AS series_id, w.property_name, w.cost_center_name,
       w.category_standard, w.item_name_standard, last_day(w.booking_date) AS booking_date,
       CAST(sum(w.gross_amount) AS DECIMAL(18,2)) AS gross_amount
FROM weekly_sums w JOIN dates d ON {_same('w', 'd')} CROSS JOIN cutoff c
WHERE d.n >= 2 AND w.booking_date <= c.cutoff
GROUP BY ALL""")

AS_OF_MONTHLY_SPEND_SQL = _with("""
, latest_curated AS (
  SELECT DISTINCT * FROM curated
  WHERE (entry_id, loaded_at) IN (SELECT entry_id, max(loaded_at) FROM bookings GROUP BY 1))
SELECT property_name, category_standard, last_day(booking_date) AS booking_month,
       CAST(coalesce(sum(gross_amount), 0) AS DECIMAL(18,2)) AS gross_amount
FROM latest_curated GROUP BY ALL""")

COMPLETE_RECENT_MONTHS_SQL = _with("""
, loads AS (SELECT DISTINCT entry_id, loaded_at, year(loaded_at) * 12 + month(loaded_at) AS load_month
            FROM bookings)
, today AS (SELECT max(load_month) - 12 AS t, max(load_month) AS newest FROM loads)
, ends AS (SELECT unnest(range((SELECT min(load_month) FROM loads), (SELECT newest + 1 FROM today))) AS k)
, valid AS (SELECT k, entry_id, max(loaded_at) AS loaded_at FROM loads JOIN ends ON load_month <= k
            GROUP BY ALL)
, known AS (
  SELECT k, property_name, last_day(booking_date) AS booking_month,
         year(booking_date) * 12 + month(booking_date) AS m,
         coalesce(sum(gross_amount), 0) AS amount
  FROM (SELECT DISTINCT * FROM curated) JOIN valid USING (entry_id, loaded_at) GROUP BY ALL)
, spend AS (SELECT m, k - m AS n, sum(amount) AS amount FROM known GROUP BY ALL)
, growth AS (
  SELECT a.n, median(CAST(b.amount AS DOUBLE) / CAST(a.amount AS DOUBLE)) AS g
  FROM spend a JOIN spend b ON a.m = b.m AND b.n = a.n + 1 CROSS JOIN today
  WHERE a.n BETWEEN 0 AND 11 AND b.m + b.n <= t AND a.amount > 0 AND b.amount > 0 GROUP BY 1)
SELECT o.property_name, o.booking_month, CAST(o.amount AS DECIMAL(18,2)) AS known_amount,
       CAST(o.amount AS DOUBLE) * coalesce((SELECT product(g) FROM growth WHERE n >= t - o.m), 1)
         AS expected_amount,
       CAST(coalesce(f.amount, 0) AS DECIMAL(18,2)) AS final_amount
FROM known o CROSS JOIN today
LEFT JOIN known f ON f.k = newest AND f.m = o.m AND f.property_name IS NOT DISTINCT FROM o.property_name
WHERE o.k = t AND o.m BETWEEN t - 11 AND t""")

UPSERT_CURATED_BOOKINGS_SQL = _with("""
SELECT DISTINCT c.*, d.copies FROM curated c
JOIN (SELECT entry_id, loaded_at, count(*) AS copies FROM bookings GROUP BY ALL) d
  ON c.entry_id = d.entry_id AND c.loaded_at = d.loaded_at
WHERE (c.entry_id, c.loaded_at) IN (SELECT entry_id, max(loaded_at) FROM bookings GROUP BY 1)
""").replace(", d.copies", "")

RUN_SUMMARY_SQL = _with(f"""
{_FIT_COUNTS}
SELECT 'raw_bookings' AS metric, (SELECT count(*) FROM bookings) AS value
UNION ALL SELECT 'bad_date_rows', (SELECT count(*) FROM typed WHERE date_status <> 'ok')
UNION ALL SELECT 'raw_mapping', (SELECT count(*) FROM item_mapping)
UNION ALL SELECT 'active_mapping', (SELECT count(*) FROM active)
UNION ALL SELECT 'joined_rows', (SELECT count(*) FROM typed t JOIN active a
                                 ON t.item_name IS NOT DISTINCT FROM a.item_name)
UNION ALL SELECT 'curated_rows', (SELECT count(*) FROM curated)
UNION ALL SELECT 'series', (SELECT count(*) FROM profile)
UNION ALL SELECT 'selected_series', (SELECT count(*) FROM flags WHERE selected)
UNION ALL SELECT 'unselected_series', (SELECT count(*) FROM flags WHERE unselected)
UNION ALL SELECT 'forecast_series', (SELECT count(*) FROM dates WHERE n >= 2)
UNION ALL SELECT 'failed_series', (SELECT count(*) FROM dates WHERE n < 2)""")


_NUMERIC = ["writing_score", "reading_score"]
_CATEGORICAL = ["gender", "race_ethnicity", "parental_level_of_education", "lunch",
                "test_preparation_course"]
_ORDER = "CASE column_name " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in
                                        enumerate(_CATEGORICAL)) + " END"

EXAM_STATISTICS_CTES = f"""
med AS (SELECT {", ".join(f"median({c}) AS {c}" for c in _NUMERIC)} FROM exam_train),
num AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, {i} AS position, (SELECT {c} FROM med) AS median, "
      f"avg(coalesce(t.{c}, (SELECT {c} FROM med))) AS mean, "
      f"stddev_pop(coalesce(t.{c}, (SELECT {c} FROM med))) AS sd FROM exam_train t"
      for i, c in enumerate(_NUMERIC))}),
cat_rows AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level FROM exam_train"
                      for c in _CATEGORICAL)}),
counts AS (SELECT column_name, level, count(*) AS n FROM cat_rows GROUP BY ALL),
totals AS (SELECT column_name, sum(n) AS total, sum(n) FILTER (WHERE level IS NULL) AS nulls
           FROM counts GROUP BY 1),
modes AS (
  SELECT column_name, level AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS r
    FROM counts WHERE level IS NOT NULL) WHERE r = 1),
sizes AS (SELECT column_name, count(*) AS size, {_ORDER} AS ord FROM counts
          WHERE level IS NOT NULL GROUP BY 1),
offsets AS (
  SELECT column_name, {len(_NUMERIC)} + coalesce(sum(size) OVER (ORDER BY ord
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset FROM sizes),
levels AS (
  SELECT c.column_name, c.level,
         (c.n + CASE WHEN c.level = m.mode THEN coalesce(t.nulls, 0) ELSE 0 END) / t.total
           AS share,
         CAST(o.offset + row_number() OVER (PARTITION BY c.column_name ORDER BY c.level) - 1
              AS INTEGER) AS position
  FROM counts c JOIN modes m USING (column_name) JOIN totals t USING (column_name)
  JOIN offsets o USING (column_name) WHERE c.level IS NOT NULL)
"""

FIT_EXAM_PREPROCESSOR_SQL = f"""
WITH {EXAM_STATISTICS_CTES.strip()}
SELECT column_name, 'median' AS statistic, NULL AS level, CAST(median AS DOUBLE) AS value,
       CAST(NULL AS INTEGER) AS position FROM num
UNION ALL SELECT column_name, 'mean', NULL, mean, NULL FROM num
UNION ALL SELECT column_name, 'scale', NULL, CASE WHEN sd = 0 THEN 1.0 ELSE sd END, position
  FROM num
UNION ALL SELECT column_name, 'mode', mode, NULL, NULL FROM modes
UNION ALL SELECT column_name, 'share', level, share, position FROM levels
UNION ALL SELECT column_name, 'scale', level,
  CASE WHEN share * (1 - share) = 0 THEN 1.0 ELSE sqrt(share * (1 - share)) END, position
  FROM levels
"""

EXAM_FEATURE_LAYOUT_SQL = f"""
WITH {EXAM_STATISTICS_CTES.strip()}
SELECT position, column_name AS feature FROM num
UNION ALL SELECT position, column_name || '=' || level FROM levels
"""


def _exam_values(table: str, split: str) -> str:
    nums = " UNION ALL ".join(
        f"SELECT t.student_id, n.position, "
        f"(coalesce(t.{c}, n.median) - n.mean) / (CASE WHEN n.sd = 0 THEN 1.0 ELSE n.sd END) "
        f"AS value FROM {table} t, num n WHERE n.column_name = '{c}'" for c in _NUMERIC)
    cats = " UNION ALL ".join(
        f"SELECT t.student_id, l.position, "
        f"(CASE WHEN coalesce(t.{c}, m.mode) = l.level THEN 1.0 ELSE 0.0 END) / "
        f"(CASE WHEN l.share * (1 - l.share) = 0 THEN 1.0 ELSE sqrt(l.share * (1 - l.share)) "
        f"END) AS value FROM {table} t, levels l, modes m "
        f"WHERE l.column_name = '{c}' AND m.column_name = '{c}'" for c in _CATEGORICAL)
    return (f"SELECT '{split}' AS split, v.student_id, list(v.value ORDER BY v.position) "
            f"AS features, CAST(any_value(x.math_score) AS DOUBLE) AS target "
            f"FROM ({nums} UNION ALL {cats}) v JOIN {table} x USING (student_id) "
            f"GROUP BY v.student_id")


PREPARE_EXAM_FEATURES_SQL = f"""
WITH {EXAM_STATISTICS_CTES.strip()}
{_exam_values('exam_train', 'train')}
UNION ALL
{_exam_values('exam_test', 'test')}
"""

APPLY_SAVED_PREPROCESSOR_SQL = f"""
WITH {EXAM_STATISTICS_CTES.strip()}
SELECT student_id, features, target FROM ({_exam_values('exam_test', 'test')})
"""

UNSEEN_LEVEL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows FROM exam_test "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM exam_train WHERE {c} IS NOT NULL) "
    f"GROUP BY 2" for c in _CATEGORICAL)

_LINEAR = LINEAR_TREND_FORECAST_SQL.strip()

PROPERTY_FORECAST_ROLLUP_SQL = f"""
SELECT property_name, booking_date, sum(predicted) AS predicted, count(*) AS series
FROM ({_LINEAR}) GROUP BY ALL
"""

CATEGORY_FORECAST_ROLLUP_SQL = f"""
SELECT category_standard, booking_date, sum(predicted) AS predicted, count(*) AS series
FROM ({_LINEAR}) GROUP BY ALL
"""

MULTI_MODEL_FORECAST_UNION_SQL = _with(f"""
, fit AS (
  SELECT {_KEYS}, avg(CAST(gross_amount AS DOUBLE)) AS mean_amount,
         max(booking_date) AS last_date
  FROM weekly_sums GROUP BY ALL HAVING count(DISTINCT booking_date) >= 2),
future AS (
  SELECT f.*, CAST(f.last_date + INTERVAL (7 * s.n) DAY AS DATE) AS booking_date
  FROM fit f CROSS JOIN range(1, 53) s(n))
SELECT {_series_label_sql()} AS series_id, {_KEYS}, last_day(booking_date) AS booking_date,
       greatest(0.0, sum(mean_amount)) AS predicted, 'weekly_mean' AS model
FROM future GROUP BY ALL""")
MULTI_MODEL_FORECAST_UNION_SQL = (f"SELECT * FROM ({MULTI_MODEL_FORECAST_UNION_SQL.strip()})\n"
                                  f"UNION ALL\nSELECT * FROM ({_LINEAR})\n")


# The lookups default to the busiest item and the busiest series (most curated rows, ties
# broken by name with nulls last).
ITEM_TRANSACTIONS_LOOKUP_SQL = _with("""
, busiest AS (SELECT item_name_standard FROM curated GROUP BY 1
              ORDER BY count(*) DESC, item_name_standard ASC NULLS LAST LIMIT 1)
SELECT c.* FROM curated c JOIN busiest b ON c.item_name_standard = b.item_name_standard""")

SERIES_DAILY_LOOKUP_SQL = _with(f"""
, busiest AS (SELECT {_KEYS} FROM curated GROUP BY ALL
              ORDER BY count(*) DESC, property_name ASC NULLS LAST,
                       cost_center_name ASC NULLS LAST, category_standard ASC NULLS LAST,
                       item_name_standard ASC NULLS LAST LIMIT 1)
SELECT d.booking_date, d.gross_amount FROM daily d JOIN busiest b ON {_same('d', 'b')}""")


def oracle_statements() -> dict[str, str]:
    """Statements keyed by the name of the job they restate."""
    return {
        "typed_bookings": TYPED_BOOKINGS_SQL,
        "active_item_mapping": ACTIVE_ITEM_MAPPING_SQL,
        "curate_bookings": CURATED_BOOKINGS_SQL,
        "quarantine_rejected_bookings": REJECTED_BOOKINGS_SQL,
        "daily_series_totals": DAILY_SERIES_TOTALS_SQL,
        "spend_cutoff": SPEND_CUTOFF_SQL,
        "series_activity_profile": SERIES_ACTIVITY_PROFILE_SQL,
        "series_eligibility": SERIES_ELIGIBILITY_SQL,
        "approx_series_profile": SERIES_ACTIVITY_PROFILE_SQL,
        "item_transactions_lookup": ITEM_TRANSACTIONS_LOOKUP_SQL,
        "series_daily_lookup": SERIES_DAILY_LOOKUP_SQL,
        "gap_filled_daily": GAP_FILLED_DAILY_SQL,
        "month_aligned_weekly": MONTH_ALIGNED_WEEKLY_SQL,
        "monthly_active_spend": MONTHLY_ACTIVE_SPEND_SQL,
        "monthly_spend_by_category": MONTHLY_SPEND_BY_CATEGORY_SQL,
        "series_label": SERIES_LABEL_SQL,
        "linear_trend_forecast": LINEAR_TREND_FORECAST_SQL,
        "ambiguous_item_mappings": AMBIGUOUS_ITEM_MAPPINGS_SQL,
        "unmapped_item_spend": UNMAPPED_ITEM_SPEND_SQL,
        "bad_booking_dates": BAD_BOOKING_DATES_SQL,
        "item_name_variants": ITEM_NAME_VARIANTS_SQL,
        "latest_booking_versions": LATEST_BOOKING_VERSIONS_SQL,
        "duplicate_booking_report": DUPLICATE_BOOKING_REPORT_SQL,
        "strict_curate_bookings": STRICT_CURATE_BOOKINGS_SQL,
        "mapping_coverage_by_property": MAPPING_COVERAGE_BY_PROPERTY_SQL,
        "monthly_series_totals": MONTHLY_SERIES_TOTALS_SQL,
        "unselected_series_daily": UNSELECTED_SERIES_DAILY_SQL,
        "own_month_weekly": OWN_MONTH_WEEKLY_SQL,
        "week_of_month_calendar": WEEK_OF_MONTH_CALENDAR_SQL,
        "forecast_calendar": FORECAST_CALENDAR_SQL,
        "forecast_failures": FORECAST_FAILURES_SQL,
        "forecast_monthly_actuals": FORECAST_MONTHLY_ACTUALS_SQL,
        "as_of_monthly_spend": AS_OF_MONTHLY_SPEND_SQL,
        "complete_recent_months": COMPLETE_RECENT_MONTHS_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "upsert_curated_bookings": UPSERT_CURATED_BOOKINGS_SQL,
        "split_series_label": SPLIT_SERIES_LABEL_SQL,
        "fit_exam_preprocessor": FIT_EXAM_PREPROCESSOR_SQL,
        "exam_feature_layout": EXAM_FEATURE_LAYOUT_SQL,
        "prepare_exam_features": PREPARE_EXAM_FEATURES_SQL,
        "apply_saved_preprocessor": APPLY_SAVED_PREPROCESSOR_SQL,
        "unseen_level_check": UNSEEN_LEVEL_CHECK_SQL,
        "property_forecast_rollup": PROPERTY_FORECAST_ROLLUP_SQL,
        "category_forecast_rollup": CATEGORY_FORECAST_ROLLUP_SQL,
        "multi_model_forecast_union": MULTI_MODEL_FORECAST_UNION_SQL,
        "curated_csv_round_trip": CURATED_BOOKINGS_SQL,
        "restart_curation_after_stop": CURATED_BOOKINGS_SQL,
        "stream_curate_bookings": CURATED_BOOKINGS_SQL,
        "stream_daily_series_totals": DAILY_SERIES_TOTALS_SQL,
        "stream_latest_versions": LATEST_BOOKING_VERSIONS_SQL,
        "resume_forecast_after_stop": LINEAR_TREND_FORECAST_SQL,
    }
