"""Order search queries over the wide order-line table of one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import highlight_terms as highlight
from shoplens.functions.text import tokens
from shoplens.operators import search as s
from shoplens.operators.ranking import global_rank, rank_within_groups
from shoplens.plans import orders as order_plans
from shoplens.sources.tables import read_table

DEFAULT_DAY = "2024-03-05"
DEFAULT_KEYWORD = "Pro"


def day_docs(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Wide rows created on ``date`` with their name tokens."""
    wide = order_plans.order_wide_build(spark, tables_dir).where(F.col("create_date") == date)
    return s.with_tokens(wide)


def hits(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Wide rows of ``date`` whose product name holds every keyword token."""
    return day_docs(spark, tables_dir, date).where(s.holds_all(F.col("_tokens"), s.keyword_terms(keyword)))


def keyword_match_all(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits of a keyword on a day: every token, any order, case ignored."""
    return hits(spark, tables_dir, date, keyword).select("detail_id", "sku_name")


def match_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Number of hits, whatever page is shown."""
    return hits(spark, tables_dir, date, keyword).agg(F.count(F.lit(1)).alias("total"))


def keyword_match_any(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD, k: int = 2
) -> DataFrame:
    """Demo search: rows sharing any keyword token, the ``k`` priciest, showing name and price."""
    docs = day_docs(spark, tables_dir, date).where(s.holds_any(F.col("_tokens"), s.keyword_terms(keyword)))
    top = s.top_k(docs, [F.col("order_price").desc(), F.col("detail_id").asc()], k)
    return top.select("rank", "sku_name", "order_price")


def scored_hits(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits with their BM25 score over the day's rows."""
    docs = day_docs(spark, tables_dir, date)
    carry = ["sku_name", "split_total_amount", "user_age", "user_gender"]
    return s.relevance(docs, s.keyword_terms(keyword), carry=carry)


def relevance_order() -> list:
    """Score descending, then detail_id ascending: a total order over hits."""
    return [F.col("score").desc(), F.col("detail_id").asc()]


def relevance_rank(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every hit with its BM25 score and its rank by score, then detail_id."""
    scored = scored_hits(spark, tables_dir, date, keyword).select("detail_id", "score")
    return global_rank(scored, relevance_order()).select("detail_id", "score", "rank")


def sale_detail(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 1,
    size: int = 20,
) -> DataFrame:
    """One page of hits by relevance, with rank, score and the buyer fields."""
    scored = scored_hits(spark, tables_dir, date, keyword)
    out = s.ranked_page(scored, relevance_order(), page, size)
    return out.select("rank", "detail_id", "score", "sku_name", "split_total_amount", "user_age", "user_gender")


def sale_detail_report(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 1,
    size: int = 20,
) -> dict[str, DataFrame]:
    """The full search answer: ``total``, the ``detail`` page and the ``stat`` charts over all hits."""
    h = hits(spark, tables_dir, date, keyword)
    stat = s.shares_rows(s.age_band_amounts(h), s.AGE_BANDS, chart="age").unionByName(
        s.shares_rows(s.gender_amounts(h), s.GENDER_NAMES, chart="gender")
    )
    return {
        "total": h.agg(F.count(F.lit(1)).alias("total")),
        "detail": sale_detail(spark, tables_dir, date, keyword, page, size),
        "stat": stat,
    }


def sale_detail_stat(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Total and charts of one search, read from the searched day of the stored wide table."""
    day = s.with_tokens(order_plans.stored_wide(spark, tables_dir).where(F.col("create_date") == date))
    return s.search_stat(day.where(s.holds_all(F.col("_tokens"), s.keyword_terms(keyword))))


def search_page(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_DAY,
    keyword: str = DEFAULT_KEYWORD,
    page: int = 2,
    size: int = 10,
) -> DataFrame:
    """One page of hits ordered by line amount (highest first), then detail_id."""
    h = hits(spark, tables_dir, date, keyword)
    order = [F.col("split_total_amount").desc_nulls_last(), F.col("detail_id").asc()]
    return s.ranked_page(h, order, page, size).select("rank", "detail_id", "split_total_amount")


def amount_by_age(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits and sales per buyer age, every age kept."""
    return s.group_amounts(hits(spark, tables_dir, date, keyword), "user_age")


def amount_by_gender(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Hits and sales per buyer gender, as exact text."""
    return s.group_amounts(hits(spark, tables_dir, date, keyword), "user_gender")


def age_band_share(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of sales by age band: under 20, 20 to 29, 30 and over."""
    return s.age_band_share(hits(spark, tables_dir, date, keyword))


def gender_share(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of sales by gender: ``M`` against every other non-null value."""
    return s.gender_share(hits(spark, tables_dir, date, keyword))


def shares_compat(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Age and gender shares in compatibility mode: bucket limits and one shared total."""
    return s.shares_compat(hits(spark, tables_dir, date, keyword))


def top_age_buckets(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD, k: int = 10
) -> DataFrame:
    """The ``k`` ages with the most hits, ties by smaller age, with their sales."""
    return s.top_buckets(hits(spark, tables_dir, date, keyword), "user_age", k).select(
        "rank", "user_age", "hits", "amount"
    )


def highlight_terms(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Each hit's product name with the keyword tokens wrapped in ``<em>`` tags."""
    h = hits(spark, tables_dir, date, keyword)
    return h.select("detail_id", highlight(F.col("sku_name"), s.keyword_terms(keyword)).alias("highlighted"))


def keyword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every logged search keyword, in order, repeats kept."""
    return read_table(spark, tables_dir, "search_requests").select("request_id", tokens(F.col("keyword")).alias("tokens"))


def _batch_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests = s.request_terms(read_table(spark, tables_dir, "search_requests"))
    queries = requests.where(F.size("q") > 0).select("dt", "q").distinct()
    days = requests.select(F.col("dt").alias("create_date")).distinct()
    wide = order_plans.order_wide_build(spark, tables_dir).join(days, "create_date", "left_semi")
    docs = s.with_tokens(wide).select(
        F.col("create_date").alias("dt"), "detail_id", "_tokens", "split_total_amount", "user_age", "user_gender"
    )
    return requests, queries, docs


def batch_search_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit total and sales shares for every logged search request at once."""
    requests, queries, docs = _batch_inputs(spark, tables_dir)
    found = s.batch_hits(queries, docs)
    age = F.col("user_age")
    g = F.col("user_gender")
    amt = s.amount()
    money = s.MONEY
    zero = F.lit(0).cast(money)

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, amt)), zero)

    sums = found.groupBy("dt", "q").agg(
        F.count(F.lit(1)).alias("total"),
        total(age < 20).alias("a1"),
        total((age >= 20) & (age < 30)).alias("a2"),
        total(age >= 30).alias("a3"),
        total(age.isNotNull()).alias("at"),
        total(g == "M").alias("m"),
        total(g != "M").alias("f"),
        total(g.isNotNull()).alias("gt"),
    )
    from shoplens.functions.shares import percent

    shares = sums.select(
        "dt", "q", "total",
        percent(F.col("a1"), F.col("at")).alias("age_under_20"),
        percent(F.col("a2"), F.col("at")).alias("age_20_to_29"),
        percent(F.col("a3"), F.col("at")).alias("age_30_plus"),
        percent(F.col("m"), F.col("gt")).alias("male"),
        percent(F.col("f"), F.col("gt")).alias("female"),
    )
    out = requests.join(shares, ["dt", "q"], "left")
    share_cols = ["age_under_20", "age_20_to_29", "age_30_plus", "male", "female"]
    return out.select(
        "request_id",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in share_cols],
    )


def batch_search_pages(spark: SparkSession, tables_dir: str, salt_buckets: int = 16) -> DataFrame:
    """The requested relevance page of every logged search request at once."""
    requests, queries, docs = _batch_inputs(spark, tables_dir)
    valid = requests.where((F.size("q") > 0) & (F.col("startpage") >= 1) & (F.col("size") >= 1))
    need = valid.groupBy("dt", "q").agg(F.max(F.col("startpage").cast("bigint") * F.col("size")).alias("_m"))
    found = s.batch_hits(queries.join(need, ["dt", "q"], "left_semi"), docs)
    scored = s.batch_scores(found, docs).join(need, ["dt", "q"])
    ranked = rank_within_groups(
        scored, ["dt", "q"], [F.col("score").desc(), F.col("detail_id").asc()], F.col("_m"), ["detail_id"], salt_buckets
    )
    lo = (F.col("startpage").cast("bigint") - 1) * F.col("size") + 1
    hi = F.col("startpage").cast("bigint") * F.col("size")
    wanted = valid.select("request_id", "dt", "q", lo.alias("_lo"), hi.alias("_hi"))
    return wanted.join(ranked, ["dt", "q"]).where("rank BETWEEN _lo AND _hi").select("request_id", "rank", "detail_id", "score")


# DuckDB SQL over ``search_requests``: the tokens of every keyword (DuckDB's form of the token pattern).
KEYWORD_TOKENS_SQL = r"""
SELECT request_id,
       regexp_extract_all(lower(coalesce(keyword, '')), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS tokens
FROM search_requests
"""


def _day_hits_sql(keyword: str = DEFAULT_KEYWORD, date: str = DEFAULT_DAY) -> str:
    from shoplens.plans.orders import WIDE_CTE_SQL

    pattern = r"\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+"
    literal = keyword.replace("'", "''")
    return WIDE_CTE_SQL + f"""
, docs AS (
  SELECT *, regexp_extract_all(lower(coalesce(sku_name, '')), '{pattern}') AS toks
  FROM wide WHERE create_date = '{date}'
), q AS (
  SELECT list_distinct(regexp_extract_all(lower('{literal}'), '{pattern}')) AS terms
), hits AS (
  SELECT docs.* FROM docs, q WHERE len(q.terms) > 0 AND list_has_all(docs.toks, q.terms)
)
"""


# DuckDB SQL: the default day's hits of the default keyword.
KEYWORD_MATCH_ALL_SQL = _day_hits_sql() + "SELECT detail_id, sku_name FROM hits"

# DuckDB SQL: the number of those hits.
MATCH_TOTAL_SQL = _day_hits_sql() + "SELECT count(*) AS total FROM hits"

# DuckDB SQL: the second page of ten hits by line amount.
SEARCH_PAGE_SQL = _day_hits_sql() + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY split_total_amount DESC NULLS LAST, detail_id) AS rank, detail_id,
         split_total_amount
  FROM hits
) WHERE rank BETWEEN 11 AND 20
"""

# DuckDB SQL: BM25 score and rank of every hit.
RELEVANCE_RANK_SQL = _day_hits_sql() + """
, stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM docs)
, terms AS (SELECT unnest(terms) AS t FROM q)
, df AS (SELECT t, count(*) FILTER (WHERE list_contains(toks, t)) AS n FROM terms, docs GROUP BY t)
, parts AS (
  SELECT hits.detail_id,
         ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl)) AS c
  FROM hits, stats, df, LATERAL (SELECT len(list_filter(hits.toks, lambda x: x = df.t)) AS tf)
)
, scores AS (SELECT detail_id, sum(c) AS score FROM parts GROUP BY detail_id)
SELECT detail_id, score, row_number() OVER (ORDER BY score DESC, detail_id) AS rank FROM scores
"""


# DuckDB SQL: hits and sales per buyer age.
AMOUNT_BY_AGE_SQL = _day_hits_sql() + """
SELECT user_age, count(*) AS hits, sum(split_total_amount) AS amount FROM hits WHERE user_age IS NOT NULL GROUP BY 1
"""

# DuckDB SQL: hits and sales per buyer gender.
AMOUNT_BY_GENDER_SQL = _day_hits_sql() + """
SELECT user_gender, count(*) AS hits, sum(split_total_amount) AS amount FROM hits
WHERE user_gender IS NOT NULL GROUP BY 1
"""


def _share_sql(part: str, total: str) -> str:
    return (f"coalesce(floor(CAST({part} AS DOUBLE) / nullif(CAST({total} AS DOUBLE), 0) * 1000 + 0.5) / 10, 0.0)")


# DuckDB SQL: sales shares by age band.
AGE_BAND_SHARE_SQL = _day_hits_sql() + f"""
, a AS (SELECT coalesce(sum(split_total_amount) FILTER (WHERE user_age < 20), 0) AS b1,
               coalesce(sum(split_total_amount) FILTER (WHERE user_age >= 20 AND user_age < 30), 0) AS b2,
               coalesce(sum(split_total_amount) FILTER (WHERE user_age >= 30), 0) AS b3,
               coalesce(sum(split_total_amount) FILTER (WHERE user_age IS NOT NULL), 0) AS t FROM hits)
SELECT 'under_20' AS name, {_share_sql('b1', 't')} AS value FROM a
UNION ALL SELECT '20_to_29', {_share_sql('b2', 't')} FROM a
UNION ALL SELECT '30_plus', {_share_sql('b3', 't')} FROM a
"""

# DuckDB SQL: sales shares by gender.
GENDER_SHARE_SQL = _day_hits_sql() + f"""
, g AS (SELECT coalesce(sum(split_total_amount) FILTER (WHERE user_gender = 'M'), 0) AS m,
               coalesce(sum(split_total_amount) FILTER (WHERE user_gender <> 'M'), 0) AS f,
               coalesce(sum(split_total_amount) FILTER (WHERE user_gender IS NOT NULL), 0) AS t FROM hits)
SELECT 'male' AS name, {_share_sql('m', 't')} AS value FROM g
UNION ALL SELECT 'female', {_share_sql('f', 't')} FROM g
"""

# DuckDB SQL: the ten ages with the most hits.
TOP_AGE_BUCKETS_SQL = _day_hits_sql() + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, user_age) AS rank, user_age, count(*) AS hits,
         sum(split_total_amount) AS amount
  FROM hits WHERE user_age IS NOT NULL GROUP BY user_age
) WHERE rank <= 10
"""


# DuckDB SQL: the two priciest rows sharing any keyword token.
KEYWORD_MATCH_ANY_SQL = _day_hits_sql() + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY order_price DESC, detail_id) AS rank, sku_name, order_price
  FROM docs, q WHERE len(q.terms) > 0 AND len(list_intersect(docs.toks, q.terms)) > 0
) WHERE rank <= 2
"""

# DuckDB SQL: the first page of twenty hits by relevance with buyer fields.
SALE_DETAIL_SQL = RELEVANCE_RANK_SQL.replace(
    "SELECT detail_id, score, row_number() OVER (ORDER BY score DESC, detail_id) AS rank FROM scores",
    """, ranked AS (SELECT detail_id, score, row_number() OVER (ORDER BY score DESC, detail_id) AS rank FROM scores)
SELECT rank, ranked.detail_id, score, sku_name, split_total_amount, user_age, user_gender
FROM ranked JOIN hits USING (detail_id) WHERE rank <= 20""",
)

# DuckDB SQL: compatibility shares over the ten most frequent ages and two most frequent genders.
SHARES_COMPAT_SQL = _day_hits_sql() + f"""
, ages AS (SELECT user_age, sum(split_total_amount) AS amount FROM (
    SELECT user_age, split_total_amount, count(*) OVER (PARTITION BY user_age) AS n FROM hits WHERE user_age IS NOT NULL)
  GROUP BY user_age, n ORDER BY n DESC, user_age LIMIT 10)
, genders AS (SELECT user_gender, sum(split_total_amount) AS amount FROM (
    SELECT user_gender, split_total_amount, count(*) OVER (PARTITION BY user_gender) AS n FROM hits
    WHERE user_gender IS NOT NULL)
  GROUP BY user_gender, n ORDER BY n DESC, user_gender LIMIT 2)
, t AS (SELECT coalesce(sum(amount), 0) AS total,
               coalesce(sum(amount) FILTER (WHERE user_age < 20), 0) AS b1,
               coalesce(sum(amount) FILTER (WHERE user_age >= 20 AND user_age < 30), 0) AS b2,
               coalesce(sum(amount) FILTER (WHERE user_age >= 30), 0) AS b3 FROM ages)
, g AS (SELECT coalesce(sum(amount) FILTER (WHERE user_gender = 'M'), 0) AS m,
               coalesce(sum(amount) FILTER (WHERE user_gender <> 'M'), 0) AS f FROM genders)
SELECT 'age' AS chart, 'under_20' AS name, {_share_sql('b1', 'total')} AS value FROM t
UNION ALL SELECT 'age', '20_to_29', {_share_sql('b2', 'total')} FROM t
UNION ALL SELECT 'age', '30_plus', {_share_sql('b3', 'total')} FROM t
UNION ALL SELECT 'gender', 'male', {_share_sql('m', 'total')} FROM t, g
UNION ALL SELECT 'gender', 'female', {_share_sql('f', 'total')} FROM t, g
"""
