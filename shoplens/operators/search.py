"""Keyword search over wide order lines: matching, BM25 relevance, paging and shares.

Tokens follow :func:`shoplens.functions.text.tokens`.  A hit holds *every*
token of the keyword, in any order; a keyword without tokens has no hits.
Relevance is BM25 (k1 = 1.2, b = 0.75) over the rows of the searched day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.shares import percent
from shoplens.functions.text import tokens

K1 = 1.2
B = 0.75
MONEY = "decimal(16,2)"
AGE_BANDS = ["under_20", "20_to_29", "30_plus"]
GENDER_NAMES = ["male", "female"]


def keyword_terms(keyword: str | None) -> Column:
    """Distinct tokens of a keyword as a constant array, tokenized by the same JVM expression as the rows."""
    return F.array_sort(F.array_distinct(tokens(F.lit(keyword).cast("string"))))


def holds_all(doc_tokens: Column, terms: Column) -> Column:
    """True when ``doc_tokens`` contains every term and there is at least one term."""
    return (F.size(terms) > 0) & F.forall(terms, lambda t: F.array_contains(doc_tokens, t))


def holds_any(doc_tokens: Column, terms: Column) -> Column:
    """True when ``doc_tokens`` shares at least one term."""
    return F.arrays_overlap(doc_tokens, terms) & (F.size(terms) > 0)


def with_tokens(df: DataFrame, column: str = "sku_name") -> DataFrame:
    """Add ``_tokens`` of ``column``."""
    return df.withColumn("_tokens", tokens(F.col(column)))


def amount() -> Column:
    """Line amount used by the sales figures; null counts as 0."""
    return F.coalesce(F.col("split_total_amount"), F.lit(0).cast(MONEY))


def bm25_term(idf: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    """One term's BM25 contribution."""
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl))


def idf(n_docs: Column, n_with_term: Column) -> Column:
    """BM25 inverse document frequency ``ln(1 + (N - n + 0.5) / (n + 0.5))``."""
    return F.log(1 + (n_docs - n_with_term + 0.5) / (n_with_term + 0.5))


def term_count(doc_tokens: Column, term: Column) -> Column:
    """Occurrences of ``term`` in ``doc_tokens``."""
    return F.size(F.filter(doc_tokens, lambda x: x == term))


def deterministic_sum(values: Column) -> Column:
    """Sum of collected doubles in sorted order, so a score does not depend on shuffle order."""
    return F.aggregate(F.array_sort(values), F.lit(0.0), lambda acc, x: acc + x)


def relevance(day_docs: DataFrame, terms: Column, key: str = "detail_id", carry: list[str] | None = None) -> DataFrame:
    """BM25 score of every hit among ``day_docs`` (which carry ``_tokens``) for one keyword.

    Term statistics come from one grouped aggregate over the day's rows, one
    output row per keyword term; the hits join it on the term.  That side is
    bounded by the number of keyword terms, so broadcasting it is safe.
    ``carry`` names hit columns to keep next to the score, so callers need no
    second pass over the day's rows.
    """
    carry = [c for c in (carry or []) if c != key]
    per_term = day_docs.select(
        F.size("_tokens").alias("dl"),
        F.col("_tokens"),
        F.explode(terms).alias("t"),
    )
    stats = per_term.groupBy("t").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("dl").alias("avgdl"),
        F.sum(F.array_contains("_tokens", F.col("t")).cast("long")).alias("n_with"),
    )
    hits = day_docs.where(holds_all(F.col("_tokens"), terms))
    per_hit_term = hits.select(key, *carry, F.size("_tokens").alias("dl"), F.col("_tokens"), F.explode(terms).alias("t"))
    scored = per_hit_term.join(F.broadcast(stats), "t").select(
        key,
        *carry,
        bm25_term(
            idf(F.col("n_docs"), F.col("n_with")),
            term_count(F.col("_tokens"), F.col("t")),
            F.col("dl"),
            F.col("avgdl"),
        ).alias("c"),
    )
    return scored.groupBy(key, *carry).agg(deterministic_sum(F.collect_list("c")).alias("score"))


def ranked_page(df: DataFrame, order: list[Column], page: int, size: int) -> DataFrame:
    """Rows at positions ``(page - 1) * size + 1 .. page * size`` of ``order``, with ``rank``.

    Planned as a distributed top-k with an offset; only the page itself is
    numbered, on at most ``size`` rows.  A page past the end, or a page or
    size below 1, is empty.
    """
    if page < 1 or size < 1:
        return df.limit(0).withColumn("rank", F.lit(None).cast("bigint"))
    skip = (page - 1) * size
    top = df.orderBy(*order).offset(skip).limit(size)
    w = Window.orderBy(*order)
    return top.withColumn("rank", (F.row_number().over(w) + skip).cast("bigint"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``order`` with ``rank`` 1..k."""
    return ranked_page(df, order, 1, k)


def age_band_amounts(hits: DataFrame) -> DataFrame:
    """One row of band amounts and their total over hits that have an age."""
    age = F.col("user_age")
    amt = amount()
    zero = F.lit(0).cast(MONEY)
    return hits.where(age.isNotNull()).agg(
        F.coalesce(F.sum(F.when(age < 20, amt)), zero).alias("under_20"),
        F.coalesce(F.sum(F.when((age >= 20) & (age < 30), amt)), zero).alias("20_to_29"),
        F.coalesce(F.sum(F.when(age >= 30, amt)), zero).alias("30_plus"),
        F.coalesce(F.sum(amt), zero).alias("total"),
    )


def gender_amounts(hits: DataFrame) -> DataFrame:
    """One row of male (exactly ``M``) and other-gender amounts and their total."""
    g = F.col("user_gender")
    amt = amount()
    zero = F.lit(0).cast(MONEY)
    return hits.where(g.isNotNull()).agg(
        F.coalesce(F.sum(F.when(g == "M", amt)), zero).alias("male"),
        F.coalesce(F.sum(F.when(g != "M", amt)), zero).alias("female"),
        F.coalesce(F.sum(amt), zero).alias("total"),
    )


def shares_rows(amounts: DataFrame, names: list[str], total: str = "total", chart: str | None = None) -> DataFrame:
    """Turn one row of amounts into one ``(name, value)`` row per share."""
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), percent(F.col(f"`{n}`"), F.col(total)).alias("value"))
                      for n in names])
    out = amounts.select(F.inline(pairs))
    if chart is not None:
        out = out.select(F.lit(chart).alias("chart"), "name", "value")
    return out


def search_stat(hits: DataFrame) -> DataFrame:
    """The age and gender charts of a search as ``chart, name, value, total``: five rows, all from one pass over the hits."""
    age, gender, amt = F.col("user_age"), F.col("user_gender"), amount()
    parts = {
        "under_20": age < 20, "20_to_29": (age >= 20) & (age < 30), "30_plus": age >= 30,
        "male": gender == "M", "female": gender != "M", "age": age.isNotNull(), "gender": gender.isNotNull(),
    }
    zero = F.lit(0).cast(MONEY)
    sums = hits.agg(*[F.coalesce(F.sum(F.when(c, amt)), zero).alias(n) for n, c in parts.items()], F.count("*").alias("total"))
    rows = [
        F.struct(F.lit(chart).alias("chart"), F.lit(n).alias("name"), percent(F.col(f"`{n}`"), F.col(chart)).alias("value"), "total")
        for chart, names in (("age", AGE_BANDS), ("gender", GENDER_NAMES)) for n in names
    ]
    return sums.select(F.inline(F.array(*rows)))


def age_band_share(hits: DataFrame) -> DataFrame:
    """Percent of sales per age band among hits with an age; always three rows."""
    return shares_rows(age_band_amounts(hits), AGE_BANDS)


def gender_share(hits: DataFrame) -> DataFrame:
    """Percent of sales for ``M`` and for every other non-null gender; always two rows."""
    return shares_rows(gender_amounts(hits), GENDER_NAMES)


def group_amounts(hits: DataFrame, column: str) -> DataFrame:
    """Hits and summed sales per non-null value of ``column``."""
    return hits.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("hits"), F.sum(amount()).cast(MONEY).alias("amount")
    )


def top_buckets(hits: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` values of ``column`` with the most hits, ties by smaller value, with ``rank``."""
    groups = group_amounts(hits, column)
    return top_k(groups, [F.col("hits").desc(), F.col(column).asc()], k)


def shares_compat(hits: DataFrame, age_buckets: int = 10, gender_buckets: int = 2) -> DataFrame:
    """Age and gender shares in compatibility mode, as older dashboards show them.

    Only the ``age_buckets`` most frequent ages and ``gender_buckets`` most
    frequent genders count, and both charts divide by the amount of the kept
    age buckets, so gender shares may pass 100.
    """
    ages = top_buckets(hits, "user_age", age_buckets).select(
        F.lit("age").alias("chart"), "user_age", F.lit(None).cast("string").alias("user_gender"), "amount")
    genders = top_buckets(hits, "user_gender", gender_buckets).select(
        F.lit("gender").alias("chart"), F.lit(None).cast("int").alias("user_age"), "user_gender", "amount")
    kept = ages.unionByName(genders)
    age = F.col("user_age")
    g = F.col("user_gender")
    is_age = F.col("chart") == "age"
    zero = F.lit(0).cast(MONEY)

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), zero)

    # One aggregate over the kept buckets of both charts gives every part and the shared total.
    sums = kept.agg(
        total(is_age & (age < 20)).alias("under_20"),
        total(is_age & (age >= 20) & (age < 30)).alias("20_to_29"),
        total(is_age & (age >= 30)).alias("30_plus"),
        total(~is_age & (g == "M")).alias("male"),
        total(~is_age & (g != "M")).alias("female"),
        total(is_age).alias("total"),
    )
    return shares_rows(sums, AGE_BANDS, chart="age").unionByName(shares_rows(sums, GENDER_NAMES, chart="gender"))


def request_terms(requests: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Add ``q``, the sorted distinct tokens of each request's keyword."""
    return requests.withColumn("q", F.array_sort(F.array_distinct(tokens(F.col(keyword_col)))))


def batch_hits(queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Hits of many ``(dt, q)`` queries at once, through an inverted index.

    ``docs`` carry ``dt``, ``detail_id``, ``_tokens`` and the fields reports
    need.  Each query is probed only by the posting list of its rarest term
    and then checked for the other terms, so no query meets rows that cannot
    match, and no pair of all queries and all rows is formed.  Returns hits
    with ``n_docs``/``avgdl`` of their day and the term statistics used for
    scoring.
    """
    postings = docs.select("*", F.explode(F.array_distinct("_tokens")).alias("t"))
    term_docs = postings.groupBy("dt", "t").agg(F.count(F.lit(1)).alias("n_with"))
    q_terms = queries.select("dt", "q", F.explode("q").alias("t")).join(term_docs, ["dt", "t"], "left")
    rarest = q_terms.groupBy("dt", "q").agg(
        F.min_by("t", F.struct(F.coalesce("n_with", F.lit(0)), "t")).alias("t"),
        F.min(F.coalesce("n_with", F.lit(0))).alias("_n"),
    ).where(F.col("_n") > 0).drop("_n")
    cand = rarest.join(postings, ["dt", "t"]).drop("t")
    return cand.where(holds_all(F.col("_tokens"), F.col("q")))


def batch_scores(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """BM25 score of every (query, hit) from per-day statistics, the same formula as :func:`relevance`."""
    day_stats = docs.groupBy("dt").agg(F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("_tokens")).alias("avgdl"))
    postings = docs.select("dt", F.explode(F.array_distinct("_tokens")).alias("t"))
    term_docs = postings.groupBy("dt", "t").agg(F.count(F.lit(1)).alias("n_with"))
    per_term = hits.select("dt", "q", "detail_id", "_tokens", F.explode("q").alias("t"))
    joined = per_term.join(term_docs, ["dt", "t"]).join(day_stats, "dt")
    contrib = joined.select(
        "dt", "q", "detail_id",
        bm25_term(idf(F.col("n_docs"), F.col("n_with")), term_count(F.col("_tokens"), F.col("t")),
                  F.size("_tokens"), F.col("avgdl")).alias("c"),
    )
    return contrib.groupBy("dt", "q", "detail_id").agg(deterministic_sum(F.collect_list("c")).alias("score"))
