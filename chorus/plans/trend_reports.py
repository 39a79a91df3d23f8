"""Topic-trend reports over the comment store.

The standard report watches two topics, solar power and rockets, over the
turn of the year 2016/17, so its buckets cross a year boundary where day,
ISO week and calendar-week keys disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import trends
from chorus.operators.buckets import period_buckets
from chorus.sources.tables import load

TOPIC_TERMS = ("% solar %", "%rocket%")
EXCLUDED_TERMS = ("%budget%",)
COMPARED_TERMS = ("% solar %", "%rocket%", "% the %")
TAGGED_TERMS = ("% solar %", "%rocket%", "% the %", "%CIA%")
COMMUNITY = "CasualCoffeeTalk"
CHART_COMMUNITIES = ("CasualCoffeeTalk", "PixelGardening", "MapMakers")
PERIOD = ("2016-12-30 10:30:00", "2017-01-17 12:00:00")
MONTH_PERIOD = ("2016-12-30 10:30:00", "2017-03-17 12:00:00")
FIRST_WEEK_2017 = ("2017-01-01 00:00:00", "2017-01-08 23:59:59")
ZONE_PERIOD = ("2016-12-30 10:30:00", "2017-03-28 12:00:00")
REPORT_ZONE = "America/New_York"
YEAR_2017 = ("2017-01-01 00:00:00", "2017-12-31 23:59:59")
QUARTER = ("2017-01-01 00:00:00", "2017-03-31 23:59:59")


def _trend(spark: SparkSession, tables_dir: str, grain: str, period=PERIOD, **kw) -> DataFrame:
    return trends.community_trend(load(spark, tables_dir, "comments"), TOPIC_TERMS, *period, grain=grain, **kw)


def community_trend_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comments mentioning solar power or rockets, per community and hour, zero-filled
    over the hours starting within the period."""
    return _trend(spark, tables_dir, "hour")


def community_trend_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comments mentioning solar power or rockets, per community and day; edge days count
    whole."""
    return _trend(spark, tables_dir, "day")


def community_trend_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same topic trend per community and ISO week (ISO week-year + week, so 2017-01-01 is
    201652)."""
    return _trend(spark, tables_dir, "week")


def community_trend_week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic trend with the legacy week key (calendar year + ISO week), where 2017-01-01 and
    the last week of December 2017 share 201752."""
    return _trend(spark, tables_dir, "week", FIRST_WEEK_2017, week_key="calendar")


def community_trend_week_tz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly topic trend with weeks that begin on Monday at midnight in New York."""
    return _trend(spark, tables_dir, "week", ZONE_PERIOD, tz=REPORT_ZONE)


def community_trend_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly trend of comments that mention solar power or rockets and also have the word "the"."""
    return _trend(spark, tables_dir, "week", YEAR_2017, also=[("% the %",)])


def emerging_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics nobody asked for yet: the ten words that rose most in each community and week."""
    return trends.emerging_words(load(spark, tables_dir, "comments"))


def community_trend_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic trend per community and calendar month."""
    return _trend(spark, tables_dir, "month", MONTH_PERIOD)


def community_trend_negated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily topic trend counting only comments that mention no budget."""
    return _trend(spark, tables_dir, "day", exclude=EXCLUDED_TERMS)


def community_trend_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily topic trend with HyperLogLog++ distinct counts, within 5% + 1 of the exact counts."""
    return _trend(spark, tables_dir, "day", approx=True)


def _terms(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    return trends.term_trend(load(spark, tables_dir, "comments"), COMMUNITY, COMPARED_TERMS, *PERIOD, grain=grain)


def term_trend_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, distinct comments of one community mentioning it, per hour."""
    return _terms(spark, tables_dir, "hour")


def term_trend_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, distinct comments of one community mentioning it, per day; a comment may count for
    several terms."""
    return _terms(spark, tables_dir, "day")


def term_trend_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, distinct comments of one community mentioning it, per ISO week."""
    return _terms(spark, tables_dir, "week")


def term_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term label, comment id) for every comment mentioning each tagged term, at any time and in
    any community."""
    return trends.term_matches(load(spark, tables_dir, "comments"), TAGGED_TERMS)


def trend_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily community trend with stacked bounds, series ascending."""
    return trends.stack_series(community_trend_day(spark, tables_dir), "subreddit")


def trend_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly community trend as one row per community, one column per ISO week."""
    weeks = period_buckets(spark, *PERIOD, grain="week").keys
    return trends.trend_matrix(community_trend_week(spark, tables_dir), "subreddit", weeks)


def trend_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and period axes of the daily community trend."""
    days = period_buckets(spark, *PERIOD, grain="day").keys
    return trends.trend_axes(community_trend_day(spark, tables_dir), "subreddit", days)


def community_trend_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly trend of three chosen communities over a quarter, stacked in the given order."""
    trend = trends.community_trend(load(spark, tables_dir, "comments"), TOPIC_TERMS, *QUARTER,
                                   grain="week", subreddits=CHART_COMMUNITIES)
    return trends.stack_series(trend, "subreddit", CHART_COMMUNITIES)


def term_trend_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily term comparison in one community, stacked in term order."""
    from chorus.functions.text import term_labels
    trend = _terms(spark, tables_dir, "day")
    return trends.stack_series(trend, "term", term_labels(COMPARED_TERMS))


# DuckDB statements of what the reports above return, over views named after
# the tables.  They join the hourly spine to the comments first, the way the
# reports were first written, so they check the aggregate-first plans rather
# than repeat them.

def _spine_sql(start: str, end: str, key: str) -> str:
    return f"""
    ticks AS (
        SELECT t FROM generate_series(date_trunc('hour', TIMESTAMP '{start}'), TIMESTAMP '{end}', INTERVAL 1 HOUR) g(t)
        WHERE t BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'),
    buckets AS (SELECT DISTINCT strftime(t, '{key}') AS period FROM ticks)"""


def _topic_trend_sql(key: str, start: str, end: str, condition: str = "", zone: str = "UTC") -> str:
    return f"""
    WITH {_spine_sql(start, end, key)},
    series AS (SELECT DISTINCT subreddit FROM comments)
    SELECT s.subreddit, b.period, CAST(count(DISTINCT c.id) AS BIGINT) AS n
    FROM series s CROSS JOIN buckets b
    LEFT JOIN comments c ON c.subreddit = s.subreddit
        AND strftime(c.created_utc AT TIME ZONE '{zone}', '{key}') = b.period
        AND (lower(c.body) LIKE '% solar %' OR lower(c.body) LIKE '%rocket%') {condition}
    GROUP BY s.subreddit, b.period"""


def _term_trend_sql(key: str) -> str:
    return f"""
    WITH {_spine_sql(*PERIOD, key)},
    terms(term, pattern) AS (VALUES ('solar', '% solar %'), ('rocket', '%rocket%'), ('the', '% the %'))
    SELECT tm.term, b.period, CAST(count(DISTINCT c.id) AS BIGINT) AS n
    FROM terms tm CROSS JOIN buckets b
    LEFT JOIN comments c ON c.subreddit = 'CasualCoffeeTalk'
        AND strftime(c.created_utc AT TIME ZONE 'UTC', '{key}') = b.period
        AND lower(c.body) LIKE tm.pattern
    GROUP BY tm.term, b.period"""


HOURLY_TOPIC_TREND_SQL = _topic_trend_sql("%Y%m%d%H", *PERIOD)
DAILY_TOPIC_TREND_SQL = _topic_trend_sql("%Y%m%d", *PERIOD)
WEEKLY_TOPIC_TREND_SQL = _topic_trend_sql("%G%V", *PERIOD)
CALENDAR_WEEK_TOPIC_TREND_SQL = _topic_trend_sql("%Y%V", *FIRST_WEEK_2017)
MONTHLY_TOPIC_TREND_SQL = _topic_trend_sql("%Y%m", *MONTH_PERIOD)
DAILY_TOPIC_TREND_EXCLUDING_SQL = _topic_trend_sql("%Y%m%d", *PERIOD, "AND NOT coalesce(lower(c.body) LIKE '%budget%', false)")
WEEKLY_TOPIC_TREND_NEW_YORK_SQL = _topic_trend_sql("%G%V", *ZONE_PERIOD, zone=REPORT_ZONE)
WEEKLY_COMBINED_TREND_SQL = _topic_trend_sql("%G%V", *YEAR_2017, "AND lower(c.body) LIKE '% the %'")
HOURLY_TERM_TREND_SQL = _term_trend_sql("%Y%m%d%H")
DAILY_TERM_TREND_SQL = _term_trend_sql("%Y%m%d")
WEEKLY_TERM_TREND_SQL = _term_trend_sql("%G%V")

STACKED_DAILY_TOPIC_TREND_SQL = f"""
    WITH trend AS ({DAILY_TOPIC_TREND_SQL})
    SELECT subreddit, period, n,
           CAST(sum(n) OVER (PARTITION BY period ORDER BY subreddit ROWS UNBOUNDED PRECEDING) - n AS BIGINT) AS y0,
           CAST(sum(n) OVER (PARTITION BY period ORDER BY subreddit ROWS UNBOUNDED PRECEDING) AS BIGINT) AS y1
    FROM trend"""

STACKED_DAILY_TERM_TREND_SQL = f"""
    WITH trend AS ({DAILY_TERM_TREND_SQL}),
    ordered AS (SELECT *, CASE term WHEN 'solar' THEN 1 WHEN 'rocket' THEN 2 ELSE 3 END AS pos FROM trend)
    SELECT term, period, n,
           CAST(sum(n) OVER (PARTITION BY period ORDER BY pos ROWS UNBOUNDED PRECEDING) - n AS BIGINT) AS y0,
           CAST(sum(n) OVER (PARTITION BY period ORDER BY pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS y1
    FROM ordered"""

WEEKLY_TOPIC_MATRIX_SQL = f"""
    WITH trend AS ({WEEKLY_TOPIC_TREND_SQL})
    SELECT subreddit,
           CAST(sum(CASE WHEN period = '201652' THEN n ELSE 0 END) AS BIGINT) AS "201652",
           CAST(sum(CASE WHEN period = '201701' THEN n ELSE 0 END) AS BIGINT) AS "201701",
           CAST(sum(CASE WHEN period = '201702' THEN n ELSE 0 END) AS BIGINT) AS "201702",
           CAST(sum(CASE WHEN period = '201703' THEN n ELSE 0 END) AS BIGINT) AS "201703"
    FROM trend GROUP BY subreddit"""

DAILY_TREND_AXES_SQL = f"""
    WITH {_spine_sql(*PERIOD, '%Y%m%d')},
    series AS (SELECT DISTINCT subreddit FROM comments)
    SELECT 'series' AS axis, CAST(row_number() OVER (ORDER BY subreddit) - 1 AS INT) AS position, subreddit AS value
    FROM series
    UNION ALL
    SELECT 'period', CAST(row_number() OVER (ORDER BY period) - 1 AS INT), period FROM buckets"""

TERM_MATCHES_SQL = """
    WITH terms(term, pattern) AS (VALUES ('solar', '% solar %'), ('rocket', '%rocket%'), ('the', '% the %'),
                                         ('CIA', '%CIA%'))
    SELECT DISTINCT tm.term, c.id FROM comments c JOIN terms tm ON lower(c.body) LIKE tm.pattern"""

CHART_WEEKLY_TOPIC_TREND_SQL = f"""
    WITH {_spine_sql(*QUARTER, '%G%V')},
    series(subreddit, pos) AS (VALUES ('CasualCoffeeTalk', 1), ('PixelGardening', 2), ('MapMakers', 3)),
    trend AS (
        SELECT s.subreddit, s.pos, b.period, CAST(count(DISTINCT c.id) AS BIGINT) AS n
        FROM series s CROSS JOIN buckets b
        LEFT JOIN comments c ON c.subreddit = s.subreddit
            AND strftime(c.created_utc AT TIME ZONE 'UTC', '%G%V') = b.period
            AND (lower(c.body) LIKE '% solar %' OR lower(c.body) LIKE '%rocket%')
        GROUP BY s.subreddit, s.pos, b.period)
    SELECT subreddit, period, n,
           CAST(sum(n) OVER (PARTITION BY period ORDER BY pos ROWS UNBOUNDED PRECEDING) - n AS BIGINT) AS y0,
           CAST(sum(n) OVER (PARTITION BY period ORDER BY pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS y1
    FROM trend"""

# Unicode lower-cases a dotted capital I (304) to two characters, DuckDB to one.
EMERGING_WORDS_SQL = r"""
    WITH dated AS (SELECT subreddit, strftime(created_utc AT TIME ZONE 'UTC', '%G%V') AS period, id, body
                   FROM comments WHERE created_utc IS NOT NULL AND id IS NOT NULL),
    weeks AS (SELECT subreddit, period, count(DISTINCT id) AS t FROM dated GROUP BY ALL),
    uses AS (SELECT DISTINCT subreddit, period, id, lower(replace(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+')), chr(304), 'i' || chr(775))) AS word FROM dated),
    counts AS (SELECT subreddit, period, word, count(*) AS n FROM uses GROUP BY ALL),
    totals AS (SELECT *, sum(t) OVER (PARTITION BY subreddit ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t0
               FROM weeks),
    compared AS (
        SELECT c.subreddit, c.period, c.word, c.n, t.t, t.t0, CAST(coalesce(sum(c.n) OVER (
            PARTITION BY c.subreddit, c.word ORDER BY c.period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS n0
        FROM counts c JOIN totals t ON c.subreddit IS NOT DISTINCT FROM t.subreddit AND c.period = t.period),
    scored AS (SELECT *, 2 * (n * ln(n / (t * (n + n0) / (t + t0)))
                              + CASE WHEN n0 > 0 THEN n0 * ln(n0 / (t0 * (n + n0) / (t + t0))) ELSE 0 END) AS score
               FROM compared WHERE t0 > 0 AND n * t0 > n0 * t)
    SELECT subreddit, period, CAST(row_number() OVER (PARTITION BY subreddit, period ORDER BY round(score, 9) DESC, word) AS INT) AS rank,
           word, CAST(n AS BIGINT) AS n, score
    FROM scored QUALIFY rank <= 10"""
