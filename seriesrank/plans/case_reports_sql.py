"""Reference SQL for the case report jobs, for DuckDB over the same tables.

Each constant states what one job returns, written directly from the job's
definition rather than from the Spark plan, so that tests can compare the two.
The tables are registered as views under their own names (``case_reports``,
``watchlist``). Shared steps are common table expressions combined below.
"""

from __future__ import annotations

# Header removed, verbatim copies counted once, typed, invalid lines dropped,
# lines of one territory and day summed.
_CLEAN = r"""
distinct_lines AS (SELECT DISTINCT * FROM case_reports),
typed AS (
  SELECT country,
    CASE
      WHEN regexp_full_match(date_rep, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_rep, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(date_rep, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_rep, '%Y-%m-%d') AS DATE)
    END AS day,
    CASE WHEN regexp_full_match(cases, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cases AS DOUBLE) END AS cases
  FROM distinct_lines
  WHERE date_rep IS DISTINCT FROM 'dateRep' AND country IS NOT NULL),
clean AS (SELECT country, day, sum(cases) AS cases FROM typed WHERE day IS NOT NULL GROUP BY country, day)"""

_RANGES = """
ranges AS (SELECT country, min(day) AS first_day, max(day) AS last_day FROM clean GROUP BY country)"""

_COMMON = """
common AS (SELECT max(first_day) AS start_day, min(last_day) AS end_day FROM ranges)"""

_SPAN = """
span AS (SELECT min(first_day) AS start_day, max(last_day) AS end_day FROM ranges)"""

# Each report with the report after it.
_NEXT = """
nexts AS (
  SELECT country, day, cases,
         lead(day) OVER (PARTITION BY country ORDER BY day) AS next_day,
         lead(cases) OVER (PARTITION BY country ORDER BY day) AS next_cases
  FROM clean)"""

_MISSING = """
missing AS (
  SELECT country, CAST(day + CAST(i AS INTEGER) AS DATE) AS day, next_day, next_cases,
         CAST(next_day - day AS INTEGER) AS diff
  FROM nexts, range(1, next_day - day) t(i)
  WHERE next_day - day > 1)"""

_FILLED = """
filled AS (
  SELECT country, day, cases, false AS imputed FROM clean
  UNION ALL
  SELECT country, day, next_cases / (diff + 1.0), true FROM missing)"""

_FILLED_SPREAD = """
prevs AS (SELECT country, day, cases, day - lag(day) OVER (PARTITION BY country ORDER BY day) AS back FROM clean),
filled AS (
  SELECT country, day, CASE WHEN back > 1 THEN cases / back ELSE cases END AS cases, false AS imputed FROM prevs
  UNION ALL
  SELECT country, day, next_cases / diff, true FROM missing)"""

_SMOOTHED = """
smoothed AS (
  SELECT *, avg(cases) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mov_average
  FROM filled)"""

_SCORED = """
scored AS (
  SELECT *,
         coalesce((mov_average - lag(mov_average) OVER (PARTITION BY country ORDER BY day)) / 100, 0.0) AS perc_increase,
         CASE WHEN lag(mov_average) OVER (PARTITION BY country ORDER BY day) = 0 OR mov_average IS NULL THEN 0.0
              ELSE coalesce(100 * (mov_average - lag(mov_average) OVER (PARTITION BY country ORDER BY day))
                            / lag(mov_average) OVER (PARTITION BY country ORDER BY day), 0.0)
         END AS relative
  FROM smoothed)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts) + "\n"


_SCORED_ALL = _with(_CLEAN, _NEXT, _MISSING, _FILLED, _SMOOTHED, _SCORED)


def _top_ten(score: str, interval: str = "common", ctes: tuple[str, ...] = ()) -> str:
    """Ranked lists per day over ``scored``, for the interval named."""
    bound = "day >= start_day AND day < end_day" if interval == "common" else "day >= start_day AND day <= end_day"
    return (
        _with(*ctes)
        + f"""
, ranked AS (
  SELECT day, country, row_number() OVER (PARTITION BY day ORDER BY round({score}, 9) + 0.0 DESC, country) AS rank
  FROM scored, {interval} WHERE {bound})
SELECT day, list(country ORDER BY rank) AS top_ten FROM ranked WHERE rank <= 10 GROUP BY day"""
    )


_STD = (_CLEAN, _RANGES, _COMMON, _SPAN, _NEXT, _MISSING)

CLEAN_REPORTS = _with(_CLEAN) + "SELECT country, day, cases FROM clean"

DROP_HEADER_ROWS = "SELECT * FROM case_reports WHERE date_rep IS DISTINCT FROM 'dateRep'"

PROJECT_REPORTS = "SELECT date_rep AS date_text, cases AS cases_text, country FROM case_reports"

PARSE_DAY = r"""
SELECT date_text,
  CASE
    WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE)
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
  END AS day
FROM (SELECT DISTINCT date_rep AS date_text FROM case_reports WHERE date_rep IS NOT NULL)"""

CAST_CASES = r"""
SELECT cases_text, CASE WHEN regexp_full_match(cases_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(cases_text AS DOUBLE) END AS value
FROM (SELECT DISTINCT cases AS cases_text FROM case_reports WHERE cases IS NOT NULL)"""

_STATUS = """
status_lines AS (
  SELECT source_file, line_no,
    CASE
      WHEN date_rep IS NOT DISTINCT FROM 'dateRep' THEN 'header'
      WHEN country IS NULL THEN 'no_country'
      WHEN date_rep IS NULL THEN 'bad_date'
      WHEN regexp_full_match(date_rep, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date_rep, '%d/%m/%Y') IS NOT NULL THEN 'ok'
      WHEN regexp_full_match(date_rep, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_rep, '%Y-%m-%d') IS NOT NULL THEN 'ok'
      ELSE 'bad_date'
    END AS status,
    coalesce(regexp_full_match(cases, '-?[0-9]+(\\.[0-9]+)?'), false) AS cases_ok
  FROM (SELECT DISTINCT * FROM case_reports))"""

VALIDATE_REPORTS = _with(_STATUS) + "SELECT source_file, line_no, status, cases_ok FROM status_lines"

DELIVERY_AUDIT = (
    _with(_STATUS)
    + """
, loads AS (
  SELECT source_file, max(copies) AS loads
  FROM (SELECT source_file, line_no, count(*) AS copies FROM case_reports GROUP BY ALL) GROUP BY source_file)
SELECT l.source_file, l.loads,
       count(*) FILTER (WHERE status <> 'header') AS lines,
       count(*) FILTER (WHERE status = 'ok') AS ok_lines,
       count(*) FILTER (WHERE status = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE status = 'no_country') AS no_country
FROM loads l JOIN status_lines s USING (source_file)
GROUP BY l.source_file, l.loads"""
)

DISTINCT_COUNTRIES = _with(_CLEAN) + "SELECT DISTINCT country FROM clean"

DATASET_SIZE = _with(_CLEAN) + "SELECT count(*) AS dataset_size, count(DISTINCT country) AS country_count FROM clean"

FIRST_N_COUNTRIES = (
    _with(_CLEAN)
    + """
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS rank, country
FROM (SELECT DISTINCT country FROM clean) ORDER BY country LIMIT 10"""
)

_FIRST_TEN = """
kept AS (SELECT DISTINCT country FROM clean ORDER BY country LIMIT 10),
clean_kept AS (SELECT * FROM clean WHERE country IN (SELECT country FROM kept))"""

PREPROCESS = _with(_CLEAN, _FIRST_TEN) + "SELECT country, day, cases FROM clean_kept"

SUMMARY_JSON = (
    _with(_CLEAN, _FIRST_TEN) + "SELECT count(*) AS dataset_size, count(DISTINCT country) AS country_count FROM clean_kept"
)

SORT_BY_DAY = _with(_CLEAN) + "SELECT row_number() OVER (ORDER BY country, day) AS seq, country, day, cases FROM clean"

FORMAT_DAY = _with(_CLEAN) + "SELECT DISTINCT day, strftime(day, '%Y-%m-%d') AS day_text FROM clean"

SQL_VIEW = _with(_CLEAN) + "SELECT day, cases FROM clean WHERE country = 'Grand_Valmora_Federation'"

_CORE = """
core AS (SELECT DISTINCT country FROM watchlist WHERE list_name = 'core' AND country IS NOT NULL)"""

RESTRICT_COUNTRIES = _with(_CLEAN, _CORE) + "SELECT country, day, cases FROM clean WHERE country IN (SELECT country FROM core)"

UNMATCHED_WATCHLIST = (
    _with(_CLEAN)
    + """
SELECT DISTINCT list_name, country FROM watchlist
WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM clean)"""
)

COUNTRY_DATE_RANGE = _with(_CLEAN, _RANGES) + "SELECT country, first_day, last_day FROM ranges"

REPORTING_INTERVAL = (
    _with(_CLEAN, _RANGES, _COMMON)
    + "SELECT start_day, end_day, CAST(coalesce(greatest(end_day - start_day, 0), 0) AS INTEGER) AS days FROM common"
)

REPORTING_INTERVAL_SPAN = (
    _with(_CLEAN, _RANGES, _SPAN)
    + "SELECT start_day, end_day, CAST(coalesce(end_day - start_day + 1, 0) AS INTEGER) AS days FROM span"
)

DAY_SPINE = (
    _with(_CLEAN, _RANGES, _COMMON)
    + """
SELECT CAST(start_day + CAST(i AS INTEGER) AS DATE) AS day FROM common, range(0, end_day - start_day) t(i)
WHERE start_day < end_day"""
)

REPORTING_COUNTRIES = (
    _with(_CLEAN, _RANGES)
    + """
SELECT CAST(first_day + CAST(i AS INTEGER) AS DATE) AS day, country FROM ranges, range(0, last_day - first_day + 1) t(i)"""
)

DAILY_ACTIVE_KEYS = (
    _with(_CLEAN, _RANGES)
    + """
, active AS (
  SELECT CAST(first_day + CAST(i AS INTEGER) AS DATE) AS day, count(*) AS active
  FROM ranges, range(0, last_day - first_day + 1) t(i) GROUP BY 1),
reporting AS (SELECT day, count(DISTINCT country) AS reporting FROM clean GROUP BY day)
SELECT a.day, a.active, coalesce(r.reporting, 0) AS reporting FROM active a LEFT JOIN reporting r USING (day)"""
)

DAY_ARITHMETIC = (
    _with(_CLEAN, _RANGES)
    + """
SELECT country, CAST(last_day - first_day AS INTEGER) AS span_days,
       CAST(last_day + 1 AS DATE) AS day_after, CAST(first_day - 1 AS DATE) AS day_before,
       first_day <= DATE '2021-01-01' AND DATE '2021-01-01' <= last_day AS covers_new_year
FROM ranges"""
)

DETECT_GAPS = (
    _with(_CLEAN, _NEXT)
    + "SELECT country, day, next_day, CAST(next_day - day AS INTEGER) AS diff FROM nexts WHERE next_day - day > 1"
)

GAP_INTERVALS = (
    _with(_CLEAN, _NEXT)
    + """
SELECT country, CAST(day + 1 AS DATE) AS gap_start, CAST(next_day - 1 AS DATE) AS gap_end,
       CAST(next_day - day AS INTEGER) AS diff
FROM nexts WHERE next_day - day > 1"""
)

MISSING_DAYS = _with(_CLEAN, _NEXT, _MISSING) + "SELECT country, day FROM missing"

NEXT_REPORT_ASOF = _with(_CLEAN, _NEXT, _MISSING) + "SELECT country, day, next_day, next_cases, diff FROM missing"

IMPUTE_GAP_VALUES = (
    _with(_CLEAN, _NEXT, _MISSING) + "SELECT country, day, next_cases / (diff + 1.0) AS cases, diff FROM missing"
)

UNION_MISSING_ROWS = (
    _with(_CLEAN, _NEXT, _MISSING)
    + """
SELECT country, day, cases, false AS imputed FROM clean
UNION ALL
SELECT country, day, 0.0, true FROM missing"""
)

FILL_MISSING_DAYS = _with(_CLEAN, _NEXT, _MISSING, _FILLED) + "SELECT country, day, cases, imputed FROM filled"

FILL_MISSING_DAYS_SPREAD = (
    _with(_CLEAN, _NEXT, _MISSING, _FILLED_SPREAD) + "SELECT country, day, cases, imputed FROM filled"
)

GAP_SUMMARY = (
    _with(_CLEAN, _NEXT)
    + """
SELECT country, min(day) AS first_day, max(day) AS last_day, count(*) AS report_days,
       count(*) FILTER (WHERE next_day - day > 1) AS gaps,
       CAST(coalesce(sum(next_day - day - 1) FILTER (WHERE next_day - day > 1), 0) AS BIGINT) AS missing_days,
       CAST(max(next_day - day) FILTER (WHERE next_day - day > 1) AS INTEGER) AS longest_diff
FROM nexts GROUP BY country"""
)

LONGEST_GAPS = (
    _with(_CLEAN, _NEXT)
    + """
, gaps AS (
  SELECT country, CAST(day + 1 AS DATE) AS gap_start, CAST(next_day - 1 AS DATE) AS gap_end,
         CAST(next_day - day AS INTEGER) AS diff
  FROM nexts WHERE next_day - day > 1)
SELECT CAST(row_number() OVER (ORDER BY diff DESC, country, gap_start) AS INTEGER) AS rank, country, gap_start, gap_end, diff
FROM gaps ORDER BY diff DESC, country, gap_start LIMIT 10"""
)

FILL_TOTALS = (
    _with(_CLEAN, _NEXT, _MISSING)
    + """
, share AS (SELECT country, cases FROM clean UNION ALL SELECT country, next_cases / (diff + 1.0) FROM missing),
prevs AS (SELECT country, day, cases, day - lag(day) OVER (PARTITION BY country ORDER BY day) AS back FROM clean),
spread AS (
  SELECT country, CASE WHEN back > 1 THEN cases / back ELSE cases END AS cases FROM prevs
  UNION ALL SELECT country, next_cases / diff FROM missing)
SELECT r.country, r.reported, s.share, p.spread
FROM (SELECT country, sum(cases) AS reported FROM clean GROUP BY country) r
JOIN (SELECT country, sum(cases) AS share FROM share GROUP BY country) s USING (country)
JOIN (SELECT country, sum(cases) AS spread FROM spread GROUP BY country) p USING (country)"""
)

MOVING_AVERAGE = _with(_CLEAN, _NEXT, _MISSING, _FILLED, _SMOOTHED) + "SELECT country, day, mov_average FROM smoothed"

PERC_INCREASE = _SCORED_ALL + "SELECT country, day, perc_increase FROM scored"

RELATIVE_INCREASE = _SCORED_ALL + "SELECT country, day, relative FROM scored"

DEFAULT_NULL_SCORE = (
    _with(_CLEAN, _NEXT, _MISSING, _FILLED, _SMOOTHED)
    + """
, changes AS (
  SELECT country, day, (mov_average - lag(mov_average) OVER (PARTITION BY country ORDER BY day)) / 100 AS change
  FROM smoothed)
SELECT country, day, change, coalesce(change, 0.0) AS score FROM changes"""
)

SERIES_STATISTICS = _SCORED_ALL + "SELECT country, day, cases, imputed, mov_average, perc_increase FROM scored"

FILTER_COUNTRY = (
    _SCORED_ALL
    + "SELECT day, cases, imputed, mov_average, perc_increase FROM scored WHERE country = 'Grand_Valmora_Federation'"
)

LOOKUP_DAY = _SCORED_ALL + "SELECT country, day, mov_average, perc_increase FROM scored WHERE day = DATE '2021-06-15'"

_SCORED_STD = (*_STD, _FILLED, _SMOOTHED, _SCORED)

DAILY_TOP_TEN = _top_ten("perc_increase", "common", _SCORED_STD)

RANKED_LIST = DAILY_TOP_TEN

PREVIEW_ROWS = f"SELECT * FROM ({DAILY_TOP_TEN}) ORDER BY day LIMIT 100"

DAILY_TOP_TEN_RELATIVE = _top_ten("relative", "common", _SCORED_STD)

DAILY_TOP_TEN_SPAN = _top_ten("perc_increase", "span", _SCORED_STD)

_FILLED_ZERO = """
filled AS (
  SELECT country, day, cases, false AS imputed FROM clean
  UNION ALL
  SELECT country, day, 0.0, true FROM missing)"""

DAILY_TOP_TEN_ZERO = _top_ten("perc_increase", "common", (*_STD, _FILLED_ZERO, _SMOOTHED, _SCORED))

DAILY_TOP_TEN_SPREAD = _top_ten("perc_increase", "common", (*_STD, _FILLED_SPREAD, _SMOOTHED, _SCORED))

RESTRICT_THEN_TOP_TEN = _top_ten(
    "perc_increase",
    "common",
    (
        _CLEAN.replace("clean AS (", "clean_all AS ("),
        _CORE,
        "\nclean AS (SELECT * FROM clean_all WHERE country IN (SELECT country FROM core))",
        _RANGES,
        _COMMON,
        _NEXT,
        _MISSING,
        _FILLED,
        _SMOOTHED,
        _SCORED,
    ),
)

_RANK_ALL = (
    _with(*_SCORED_STD)
    + """
, ranked AS (
  SELECT day, country, perc_increase,
         row_number() OVER (PARTITION BY day ORDER BY round(perc_increase, 9) + 0.0 DESC, country) AS rank
  FROM scored, common WHERE day >= start_day AND day < end_day)
"""
)

DAILY_TOP_K = _RANK_ALL + "SELECT day, CAST(rank AS INTEGER) AS rank, country, perc_increase AS score FROM ranked WHERE rank <= 10"

DAILY_RANK_ALL = _RANK_ALL + "SELECT day, country, rank, perc_increase FROM ranked"

TOP_TEN_DAYS_PER_KEY = (
    _RANK_ALL
    + """
SELECT country, count(*) AS days_in_top, CAST(min(rank) AS INTEGER) AS best_rank, min(day) AS first_day, max(day) AS last_day
FROM ranked WHERE rank <= 10 GROUP BY country"""
)

# A ten-slot buffer never reset: keys offered in name order on each day from
# the interval's start, never reset, frozen once it holds ten entries, kept in
# ascending score order with ties in offering order.
FROZEN_BUFFER_TOP_TEN = (
    _with(*_SCORED_STD)
    + """
, keys AS (SELECT country, row_number() OVER (ORDER BY country) - 1 AS key_no, count(*) OVER () AS key_count
           FROM (SELECT DISTINCT country FROM scored)),
offers AS (
  SELECT s.country, s.day - c.start_day AS day_no, (s.day - c.start_day) * k.key_count + k.key_no AS offer, s.perc_increase
  FROM scored s JOIN keys k USING (country), common c
  WHERE s.day >= c.start_day AND s.day < c.end_day),
entries AS (SELECT * FROM offers WHERE offer < 10),
spine AS (SELECT CAST(start_day + CAST(i AS INTEGER) AS DATE) AS day, i AS day_no
          FROM common, range(0, end_day - start_day) t(i) WHERE start_day < end_day)
SELECT sp.day, list(e.country ORDER BY e.perc_increase, e.offer) AS top_ten
FROM spine sp JOIN entries e ON e.day_no <= sp.day_no
GROUP BY sp.day"""
)


def top_ten_over(clean_cte: str, fill: str = "share") -> str:
    """The daily top ten over any ``clean(country, day, cases)`` table given as a CTE body."""
    filled = _FILLED if fill == "share" else _FILLED_SPREAD
    return _top_ten(
        "perc_increase",
        "common",
        (f"\nclean AS ({clean_cte})", _RANGES, _COMMON, _SPAN, _NEXT, _MISSING, filled, _SMOOTHED, _SCORED),
    )


def top_k_rows_over(clean_cte: str) -> str:
    """Ranked rows ``(day, rank, country, perc_increase)`` of the daily top ten over a clean CTE body."""
    return (
        _with(f"\nclean AS ({clean_cte})", _RANGES, _COMMON, _NEXT, _MISSING, _FILLED, _SMOOTHED, _SCORED)
        + """
, ranked AS (
  SELECT day, country, perc_increase,
         row_number() OVER (PARTITION BY day ORDER BY round(perc_increase, 9) + 0.0 DESC, country) AS rank
  FROM scored, common WHERE day >= start_day AND day < end_day)
SELECT day, CAST(rank AS INTEGER) AS rank, country, perc_increase FROM ranked WHERE rank <= 10"""
    )


def scored_over(clean_cte: str) -> str:
    """The scored series over a clean CTE body."""
    return (
        _with(f"\nclean AS ({clean_cte})", _NEXT, _MISSING, _FILLED, _SMOOTHED, _SCORED)
        + "SELECT country, day, cases, imputed, mov_average, perc_increase FROM scored"
    )


def clean_cte_body() -> str:
    """The clean reports of ``case_reports`` as a query, for use inside another CTE."""
    return _with(_CLEAN) + "SELECT country, day, cases FROM clean"

INCIDENCE_14_DAY = (
    _with(_CLEAN)
    + r"""
, people AS (
  SELECT typed.country, max(CASE WHEN regexp_full_match(pop_data, '[0-9]+(\.[0-9]+)?') AND CAST(pop_data AS DOUBLE) > 0
                                 THEN CAST(pop_data AS DOUBLE) END) AS population
  FROM case_reports JOIN (SELECT DISTINCT country FROM clean) typed ON typed.country = case_reports.country
  WHERE regexp_full_match(date_rep, '[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND coalesce(try_strptime(date_rep, '%d/%m/%Y'), try_strptime(date_rep, '%Y-%m-%d')) IS NOT NULL
  GROUP BY 1),
summed AS (
  SELECT a.country, a.day, (SELECT sum(b.cases) FROM clean b
                            WHERE b.country = a.country AND b.day > a.day - 14 AND b.day <= a.day) AS cases_14_days
  FROM clean a)
SELECT country, day, cases_14_days, population, 100000 * cases_14_days / population AS incidence
FROM summed LEFT JOIN people USING (country)"""
)

WEEKLY_SITUATION_REPORT = r"""
WITH lines AS (
  SELECT continent, country,
    CAST(date_trunc('week', CASE
      WHEN regexp_full_match(date_rep, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_rep, '%d/%m/%Y')
      WHEN regexp_full_match(date_rep, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_rep, '%Y-%m-%d')
    END) AS DATE) AS week,
    CASE WHEN regexp_full_match(cases, '-?[0-9]+(\.[0-9]+)?') THEN CAST(cases AS DOUBLE) END AS cases,
    CASE WHEN regexp_full_match(deaths, '-?[0-9]+(\.[0-9]+)?') THEN CAST(deaths AS DOUBLE) END AS deaths
  FROM (SELECT DISTINCT * FROM case_reports)
  WHERE date_rep IS DISTINCT FROM 'dateRep' AND country IS NOT NULL),
areas AS (
  SELECT week, 'continent' AS level, continent AS area, sum(cases) AS cases, sum(deaths) AS deaths,
         count(DISTINCT country) AS territories
  FROM lines WHERE week IS NOT NULL AND continent IS NOT NULL GROUP BY week, continent
  UNION ALL
  SELECT week, 'world', 'world', sum(cases), sum(deaths), count(DISTINCT country)
  FROM lines WHERE week IS NOT NULL GROUP BY week)
SELECT a.week, a.level, a.area, a.cases, a.deaths, a.territories, b.cases AS previous_cases
FROM areas a LEFT JOIN areas b ON b.level = a.level AND b.area = a.area AND b.week = a.week - 7"""

REPAIR_REPORT_DATES = r"""
WITH readings AS (
  SELECT source_file, line_no, country, date_rep AS date_text,
    CAST(CASE
      WHEN regexp_full_match(date_rep, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date_rep, '%d/%m/%Y')
      WHEN regexp_full_match(date_rep, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_rep, '%Y-%m-%d')
    END AS DATE) AS text_day,
    CAST(CASE WHEN regexp_full_match(rep_day || '/' || rep_month || '/' || rep_year, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN try_strptime(rep_day || '/' || rep_month || '/' || rep_year, '%d/%m/%Y') END AS DATE) AS day
  FROM (SELECT DISTINCT * FROM case_reports))
SELECT * FROM readings WHERE day IS NOT NULL AND text_day IS DISTINCT FROM day"""
