"""Laws between queries on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.plans import activity, cdc, orders, search


def test_hours_sum_to_the_day_total(spark, sf001):
    for day in ("2024-03-02", "2024-03-05", "2024-03-14"):
        total = activity.dau_total(spark, sf001, date=day).first()["devices"]
        hours = activity.dau_by_hour(spark, sf001, date=day).agg(F.sum("devices")).first()[0] or 0
        assert hours == total
        assert activity.dau_read_day(spark, sf001, date=day).count() == total


def test_entry_counts_and_new_devices_add_up(spark, sf001):
    entries = activity.entry_pages(spark, sf001).count()
    assert activity.entry_page_counts(spark, sf001).agg(F.sum("entries")).first()[0] == entries
    series = activity.dau_daily_series(spark, sf001)
    devices = activity.device_first_seen(spark, sf001).count()
    assert series.agg(F.sum("new_devices")).first()[0] == devices
    assert series.where((F.col("new_devices") > F.col("devices")) | (F.col("devices") > F.col("entries"))).count() == 0


def test_rejects_and_parsed_cover_every_message_once(spark, sf001):
    parsed = activity.page_log_parse(spark, sf001).select("log_partition", "log_offset")
    rejects = activity.page_log_rejects(spark, sf001).select("log_partition", "log_offset")
    messages = spark.read.parquet(f"{sf001}/page_log.parquet").select("log_partition", "log_offset").distinct()
    both = parsed.unionByName(rejects)
    assert both.count() == messages.count() == both.distinct().count()


def test_arrival_winners_have_the_same_keys(spark, sf001):
    a = activity.daily_active_devices(spark, sf001).select("dt", "mid")
    b = activity.first_visits_by_arrival(spark, sf001).select("dt", "mid")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pairs_and_unmatched_cover_every_line(spark, sf001):
    lines = orders.order_lines(spark, sf001).count()
    pairs = orders.order_pairs_within_window(spark, sf001).count()
    assert pairs + orders.unmatched_lines(spark, sf001).count() == lines
    assert orders.order_wide_build(spark, sf001).count() == pairs


def test_deleted_users_are_a_subset(spark, sf001):
    full = cdc.dim_user_current(spark, sf001).select("id")
    kept = cdc.dim_user_current_with_deletes(spark, sf001).select("id")
    assert kept.exceptAll(full).count() == 0


def test_search_pages_partition_the_ranked_hits(spark, sf001):
    ranked = [(r["detail_id"], r["rank"]) for r in search.relevance_rank(spark, sf001, keyword="Pro").collect()]
    paged = []
    for page in range(1, 5):
        paged += [(r["detail_id"], r["rank"]) for r in search.sale_detail(spark, sf001, keyword="pro", page=page,
                                                                          size=2).collect()]
    assert sorted(paged) == sorted(ranked)
    assert search.match_total(spark, sf001, keyword="PRO").first()["total"] == len(ranked)


def test_batch_search_equals_one_search_per_request(spark, sf001):
    from tests.compare import duckdb_rows, norm

    requests = spark.read.parquet(f"{sf001}/search_requests.parquet").collect()
    totals = {r["request_id"]: r for r in search.batch_search_totals(spark, sf001).collect()}
    pages = {}
    for r in search.batch_search_pages(spark, sf001).collect():
        pages.setdefault(r["request_id"], []).append((r["rank"], r["detail_id"], norm(r["score"])))
    base_len = len(search._day_hits_sql())
    for req in requests:
        kw = req["keyword"] or ""
        base = search._day_hits_sql(kw, req["dt"])
        total = duckdb_rows(sf001, base + search.MATCH_TOTAL_SQL[base_len:])[0][0]
        ages = dict(duckdb_rows(sf001, base + search.AGE_BAND_SHARE_SQL[base_len:]))
        genders = dict(duckdb_rows(sf001, base + search.GENDER_SHARE_SQL[base_len:]))
        got = totals[req["request_id"]]
        assert got["total"] == total
        assert (got["age_under_20"], got["age_20_to_29"], got["age_30_plus"]) == (
            ages["under_20"], ages["20_to_29"], ages["30_plus"])
        assert (got["male"], got["female"]) == (genders["male"], genders["female"])
        ranked = duckdb_rows(sf001, base + search.RELEVANCE_RANK_SQL[base_len:])
        lo, hi = (req["startpage"] - 1) * req["size"] + 1, req["startpage"] * req["size"]
        want = sorted((rank, detail, norm(score)) for detail, score, rank in ranked if lo <= rank <= hi)
        assert sorted(pages.get(req["request_id"], [])) == want


def test_late_bound_splits_each_day(spark, sf001):
    bound = {r["dt"]: r for r in activity.dau_late_bound(spark, sf001).collect()}
    daily = {r["dt"]: r for r in activity.dau_daily_series(spark, sf001).collect()}
    assert bound.keys() == daily.keys()
    for dt, r in bound.items():
        assert r["devices"] + r["late_only_devices"] == daily[dt]["devices"]
        assert r["late_entries"] <= daily[dt]["entries"]


def test_ranged_snapshot_read_equals_the_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/user_info.parquet")
    for splits in (1, 4, 16):
        got = cdc.user_snapshot_read(spark, sf001, num_splits=splits)
        assert got.columns == table.columns
        assert got.exceptAll(table).count() == 0 and table.exceptAll(got).count() == 0


def test_bootstrap_round_trip_keeps_non_blank_cells(spark, sf001):
    back = {r["id"]: r["cells"] for r in cdc.snapshot_roundtrip(spark, sf001).collect()}
    boot = {r["row_id"]: {k: v for k, v in r["data"].items() if v != ""}
            for r in cdc.dim_bootstrap(spark, sf001).where("table = 'user_info'").collect()}
    assert back == boot


def test_approximate_devices_stay_within_five_percent(spark, sf001):
    exact = {r["dt"]: r["devices"] for r in activity.dau_daily_series(spark, sf001).collect()}
    approx = {r["dt"]: r["approx_devices"] for r in activity.approx_daily_devices(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for dt, n in exact.items():
        assert abs(approx[dt] - n) <= 0.05 * n
