"""Hand-worked cases on small rows built here, including NULLs and repeats."""

import datetime as dt

from pyspark.sql import functions as F

from cumulus.functions.dates import strict_utc_timestamp, utc_date
from cumulus.operators import activity, dimensions, facts, funnels, growth, metric_arrays, scd, sequences
from cumulus.operators.graph import cooccurrence_pairs

D = dt.date
UTC = dt.timezone.utc


def ts(y, m, d, hh=12, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def events(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, url string, event_time timestamp")


def test_union_step_appends_oldest_first(spark):
    # The job's own example: [2023-01-30] and two events on 01-31 give [01-30, 01-31].
    uid = 444502572952128450
    prev = spark.createDataFrame([(uid, [D(2023, 1, 30)], D(2023, 1, 30))], "user_id bigint, dates_active array<date>, date date")
    today = spark.createDataFrame([(uid,), (uid,)], "user_id bigint")
    out = activity.datelist_step(prev, today, "user_id", D(2023, 1, 31), newest_first=False).collect()
    assert [(r.user_id, r.dates_active, r.date) for r in out] == [(uid, [D(2023, 1, 30), D(2023, 1, 31)], D(2023, 1, 31))]


def test_prepend_step_newest_first_and_rerun(spark):
    prev = spark.createDataFrame([(1, [D(2023, 1, 30)], D(2023, 1, 30)), (2, [D(2023, 1, 29)], D(2023, 1, 30))],
                                 "user_id bigint, dates_active array<date>, date date")
    today = spark.createDataFrame([(1,), (3,)], "user_id bigint")
    once = activity.datelist_step(prev, today, "user_id", D(2023, 1, 31))
    twice = activity.datelist_step(once, today, "user_id", D(2023, 1, 31))
    got = {r.user_id: r.dates_active for r in twice.collect()}
    assert got == {1: [D(2023, 1, 31), D(2023, 1, 30)], 2: [D(2023, 1, 29)], 3: [D(2023, 1, 31)]}


def test_null_key_merges_across_days(spark):
    prev = spark.createDataFrame([(1, None, [D(2025, 1, 1)])], "user_id bigint, browser_type string, dates_active array<date>")
    today = spark.createDataFrame([(1, None)], "user_id bigint, browser_type string")
    out = activity.datelist_step(prev, today, ["user_id", "browser_type"], D(2025, 1, 2)).collect()
    assert len(out) == 1 and out[0].dates_active == [D(2025, 1, 2), D(2025, 1, 1)]


def test_daily_aggregate_seed(spark):
    # The job's own example: one hit on 2023-01-03 gives [0.0, 0.0, 1.0].
    ev = events(spark, [(444502572952128450, "/", ts(2023, 1, 3)), (None, "/", ts(2023, 1, 3))])
    counts = metric_arrays.daily_counts(ev)
    out = metric_arrays.metric_array_seed(counts, "user_id", D(2023, 1, 3)).collect()
    assert [(r.month_start, r.metric_name, r.metric_array) for r in out] == [(D(2023, 1, 1), "site_hits", [0.0, 0.0, 1.0])]


def test_metric_array_step_rerun_and_skip_stay_aligned(spark):
    ev = events(spark, [(7, "/", ts(2025, 1, 3)), (7, "/", ts(2025, 1, 3, 13))])
    counts = metric_arrays.daily_counts(ev)
    empty = spark.createDataFrame([], "user_id bigint, month_start date, metric_name string, metric_array array<float>")
    day3 = metric_arrays.metric_array_step(empty, counts, "user_id", D(2025, 1, 3))
    day4 = metric_arrays.metric_array_step(day3, counts, "user_id", D(2025, 1, 4))
    day4_again = metric_arrays.metric_array_step(day4, counts, "user_id", D(2025, 1, 4))
    assert [r.metric_array for r in day4_again.collect()] == [[0.0, 0.0, 2.0, 0.0]]
    skipped = metric_arrays.metric_array_step(day3, counts, "user_id", D(2025, 1, 6))
    assert [r.metric_array for r in skipped.collect()] == [[0.0, 0.0, 2.0, 0.0, 0.0, 0.0]]


def test_bitmask_and_literal(spark):
    days = spark.createDataFrame([(1, D(2025, 1, 29)), (1, D(2025, 1, 31)), (1, D(2025, 1, 31)), (2, D(2024, 11, 1))],
                                 "user_id bigint, active_date date")
    m = {r.user_id: r for r in activity.datelist_bitmask(days, "user_id", D(2025, 1, 31)).collect()}
    assert m[1].datelist_int == 0xA0000000 and m[1].daily_active and m[1].weekly_active
    assert m[1].bits == "10100000000000000000000000000000"
    assert m[2].datelist_int == 0 and not m[2].monthly_active
    lit = {r.user_id: r for r in activity.datelist_bitmask(days, "user_id", D(2025, 1, 31), literal=True).collect()}
    assert lit[1].datelist_int == 0x40000000 and not lit[1].daily_active


def test_growth_states(spark):
    days = spark.createDataFrame([(1, D(2025, 1, 1)), (1, D(2025, 1, 2)), (1, D(2025, 1, 5))], "user_id bigint, active_date date")
    out = growth.growth_backfill(days, "user_id", D(2025, 1, 6)).orderBy("date").collect()
    assert [r.daily_active_state for r in out] == ["New", "Retained", "Churned", "Stale", "Resurrected", "Churned"]
    one = spark.createDataFrame([(2, D(2025, 1, 1))], "user_id bigint, active_date date")
    weekly = [r.weekly_active_state for r in growth.growth_backfill(one, "user_id", D(2025, 1, 10)).orderBy("date").collect()]
    assert weekly == ["New"] + ["Retained"] * 7 + ["Churned", "Stale"]
    literal = growth.growth_backfill(one, "user_id", D(2025, 1, 10), literal=True).orderBy("date").collect()
    assert [r.weekly_active_state for r in literal] == ["New"] + ["Retained"] * 8 + ["Stale"]


def test_growth_step_chain_equals_backfill(spark):
    days = spark.createDataFrame(
        [(1, D(2025, 1, 1)), (1, D(2025, 1, 2)), (1, D(2025, 1, 5)), (2, D(2025, 1, 3)), (2, D(2025, 1, 12))],
        "user_id bigint, active_date date",
    )
    end = D(2025, 1, 14)
    full = {(r.user_id, r.date): r for r in growth.growth_backfill(days, "user_id", end).collect()}
    state = None
    d = D(2025, 1, 1)
    while d <= end:
        today = days.where(F.col("active_date") == F.lit(d)).select("user_id")
        prev = state if state is not None else spark.createDataFrame(
            [], "user_id bigint, first_active_date date, last_active_date date, dates_active array<date>"
        )
        state = growth.growth_step(prev, today, "user_id", d).cache()
        for r in state.collect():
            f = full[(r.user_id, d)]
            assert (r.daily_active_state, r.weekly_active_state, r.dates_active) == (
                f.daily_active_state, f.weekly_active_state, f.dates_active)
        d += dt.timedelta(days=1)


def test_lifecycle_states(spark):
    years = spark.createDataFrame([("a", 2001), ("a", 2004), ("a", 2004)], "player_name string, season int")
    got = [r.active_state for r in growth.lifecycle_backfill(years, "player_name", "season", 2004).orderBy("current_season").collect()]
    assert got == ["New", "Retired", "Stayed Retired", "Returned from Retirement"]
    lit = growth.lifecycle_backfill(years, "player_name", "season", 2004, literal=True).orderBy("current_season").collect()
    assert [r.active_state for r in lit] == ["New", "Retired", "Retired", "Continued Playing"]


def test_funnel_examples(spark):
    def t(h, m):
        return ts(2025, 1, 1, h, m)

    ev = events(spark, [
        (1, "/signup", t(9, 0)), (1, "/api/v1/login", t(9, 5)),
        (2, "/signup", t(9, 0)), (2, "/signup", t(9, 1)),
        (3, "/signup", t(9, 0)), (3, "/signup", t(9, 0)),
        (4, "/api/v1/login", t(9, 0)), (4, "/signup", t(9, 3)),
        (None, "/signup", t(9, 0)),
    ])
    r = funnels.funnel_conversion(ev).collect()[0]
    assert (r.num_starters, r.num_with_followup, r.num_converted) == (4, 2, 1)
    assert r.pct_converted == 0.5 and r.pct_converted_all == 0.25
    pages = events(spark, [(1, "a", t(8, 0)), (1, "a", t(8, 1)), (1, "/api/v1/login", t(8, 2)), (1, "a", t(8, 1))])
    p = {x.url: x for x in funnels.funnel_by_page(pages, min_hits=0).collect()}
    assert (p["a"].num_hits, p["a"].num_converted, p["a"].num_users, p["a"].pct_converted) == (3, 2, 1, 2.0)


def test_sequences(spark):
    rows = spark.createDataFrame([(1, i, w) for i, w in enumerate([True, False, True, True, False])], "k int, n int, w boolean")
    assert sequences.best_rolling_window(rows, "k", ["n"], F.col("w"), 3).collect()[0].max_wins == 2
    pts = [12.0, 11.0, None, 15.0, 10.0, 20.0, 21.0, 22.0]
    rows = spark.createDataFrame([(1, i, p) for i, p in enumerate(pts)], "k int, n int, pts double")
    assert sequences.longest_streak(rows, "k", ["n"], F.col("pts") > 10).collect()[0].longest_streak == 3


def test_minutes_and_flags(spark):
    df = spark.createDataFrame([("12:30", "DNP - Coach"), ("12", None), (None, "dnp"), ("7:30:00", "NWT"), ("ab", "")],
                               "min string, comment string")
    got = df.select(facts.minutes_played("min").alias("m"), facts.flag("comment", "DNP").alias("f")).collect()
    assert [(r.m, r.f) for r in got] == [(12.5, True), (12.0, False), (None, False), (7.5, False), (None, False)]


def test_player_pairs(spark):
    df = spark.createDataFrame([(1, 10, "A", 5.0), (2, 10, "A", None), (3, 10, "B", 7.0)], "pid bigint, gid bigint, team string, pts double")
    got = {(r.s, r.o, r.edge_type): (r.num_games, r.subject_points, r.object_points)
           for r in cooccurrence_pairs(df, "gid", "pid", "team", "pts").collect()}
    assert got == {(2, 1, "shares_team"): (1, None, 5.0), (3, 1, "plays_against"): (1, 7.0, 5.0), (3, 2, "plays_against"): (1, 7.0, None)}


def test_scd_runs_and_step(spark):
    states = spark.createDataFrame(
        [("p", s, c) for s, c in [(2001, "good"), (2002, "good"), (2003, "star"), (2004, "good")]] + [("q", 2003, None), ("q", 2004, "bad")],
        "player_name string, season int, scoring_class string",
    )
    runs = scd.scd2_runs(states, ["player_name"], "season", ["scoring_class"])
    got = sorted((r.player_name, r.start_season, r.end_season, r.scoring_class) for r in runs.collect())
    assert got == [("p", 2001, 2002, "good"), ("p", 2003, 2003, "star"), ("p", 2004, 2004, "good"),
                   ("q", 2003, 2003, None), ("q", 2004, 2004, "bad")]
    snap = spark.createDataFrame([("p", "good"), ("q", "star"), ("r", "bad")], "player_name string, scoring_class string")
    nxt = scd.scd2_step(runs, snap, ["player_name"], ["scoring_class"], 2005)
    got = {(r.player_name, r.scoring_class, r.start_season, r.end_season) for r in nxt.collect()}
    assert ("p", "good", 2004, 2005) in got and ("q", "bad", 2004, 2004) in got
    assert ("q", "star", 2005, 2005) in got and ("r", "bad", 2005, 2005) in got and len(got) == 7


def test_actor_mean_and_literal(spark):
    films = spark.createDataFrame(
        [("Ann", "a1", "f1", 2000, 10, 9.0, "x1"), ("Ann", "a1", "f2", 2000, 10, 6.0, "x2"), ("Ann", "a1", "f3", 2001, 5, None, "x3")],
        "actor string, actorid string, film string, year int, votes int, rating float, filmid string",
    )
    y2000 = dimensions.actors_as_of(films, 2000).collect()[0]
    assert y2000.quality_class == "good" and len(y2000.films) == 2 and y2000.is_active
    assert dimensions.actors_as_of(films, 2000, literal=True).collect()[0].quality_class == "star"
    stepped = dimensions.actors_step(dimensions.actors_as_of(films, 2000), films, 2001).collect()[0]
    assert stepped.asDict() == dimensions.actors_as_of(films, 2001).collect()[0].asDict()
    assert stepped.quality_class == "bad"


def test_player_step_equals_as_of(spark):
    rows = spark.createDataFrame(
        [("a", 2001, 80.0, 21.0, "USA"), ("a", 2003, 70.0, 10.0, None), ("b", 2002, 10.0, None, "FR")],
        "player_name string, season int, gp float, pts float, country string",
    ).select(
        "player_name", "season", "gp", "pts", F.lit(1.0).alias("reb"), F.lit(2.0).alias("ast"), "country",
        *[F.lit(None).cast("string").alias(a) for a in dimensions.PLAYER_ATTRS if a != "country"],
    )
    prev = dimensions.players_as_of(rows, 2002)
    stepped = {r.player_name: r.asDict() for r in dimensions.players_step(prev, rows, 2003).collect()}
    direct = {r.player_name: r.asDict() for r in dimensions.players_as_of(rows, 2003).collect()}
    assert stepped == direct
    assert direct["a"]["country"] == "USA" and direct["a"]["scoring_class"] == "bad"
    assert direct["b"]["years_since_last_active"] == 1 and direct["b"]["scoring_class"] == "bad"
    back = {(r.player_name, r.current_season): r.scoring_class for r in dimensions.players_backfill(rows, 2003).collect()}
    assert back[("a", 2001)] == "star" and back[("a", 2002)] == "star" and back[("a", 2003)] == "bad"


def test_strict_event_time(spark):
    df = spark.createDataFrame([("2025-01-05T07:45:57.596Z",), ("2025-01-05T07:45:57.596123Z",), ("2025-01-05 07:45:57.596",),
                                ("1738451141900",), ("2025-01-05T07:45:57.59Z",), (None,)], "t string")
    got = [r.x for r in df.select(strict_utc_timestamp("t").alias("x")).collect()]
    assert got[0] == dt.datetime(2025, 1, 5, 7, 45, 57, 596000) and all(x is None for x in got[1:])


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(ts(2025, 1, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date("t").alias("d")).collect()[0].d == D(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
