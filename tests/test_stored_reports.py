"""Reports that are stored tables: chained periods equal rebuilds, reruns change nothing, joins use the layout."""

import pytest
from pyspark.sql import functions as F

from cumulus.jobs import actor_tables
from cumulus.operators import scd, sequences
from cumulus.plans import actors, games, matches, stored, web


def rows(df):
    return sorted((repr(r.asDict(recursive=True)) for r in df.collect()))


def test_actor_tables_by_year_equal_rebuilds(spark, odd, scratch):
    films = spark.read.parquet(f"{odd}/actor_films.parquet")
    newest = films.agg(F.max("year")).first()[0]
    actor_tables.run(spark, films, scratch, newest - 3, newest - 1)
    actor_tables.run(spark, films, scratch, newest - 3, newest)  # goes on after the last stored year
    history = rows(actor_tables.versions(spark, scratch).select("actorid", "quality_class", "is_active", "start_year", "end_year"))
    assert history == rows(actors._year_runs(films, newest).select("actorid", "quality_class", "is_active", "start_year", "end_year"))
    report = {r.year: r for r in actor_tables.year_report(spark, scratch, newest - 3, newest).collect()}
    actor_tables.run(spark, films, scratch, newest - 3, newest)
    assert {r.year: r for r in actor_tables.year_report(spark, scratch, newest - 3, newest).collect()} == report
    assert report[newest].num_credits == films.where(F.col("year") <= newest).count()
    for y in range(newest - 2, newest + 1):
        assert report[y].num_opened - report[y].num_closed == report[y].num_actors - report[y - 1].num_actors


def test_actor_history_seed_opens_one_version_for_each_actor(spark, odd):
    seed = actors.actors_history_scd_seed(spark, odd)
    assert seed.count() == spark.read.parquet(f"{odd}/actor_films.parquet").where("year <= 2024").select("actorid").distinct().count()
    assert seed.where((F.col("end_date") != F.lit(scd.OPEN_END)) | (F.col("start_date") != "1998-01-01")).isEmpty()


@pytest.mark.parametrize(
    ("report", "plain"),
    [
        (stored.fct_game_details, games.fct_game_details_build),
        (stored.game_points_dashboard_detailed, games.game_points_dashboard_detailed),
        (stored.monthly_user_site_hits, web.monthly_user_site_hits_backfill),
        (stored.host_activity_reduced, web.host_activity_reduced_monthly),
        (stored.match_layout_sorted, matches.match_layout_sorted),
    ],
)
def test_stored_reports_hold_the_same_rows_after_a_rerun(spark, odd, scratch, report, plain):
    expected = rows(plain(spark, odd))
    for _ in range(2):
        again = report(spark, odd, root=scratch)
        assert again.columns == plain(spark, odd).columns
        assert rows(again) == expected


def test_constraint_reports_pile_up_with_their_date(spark, odd, scratch):
    first = rows(stored.table_constraint_report(spark, odd, root=scratch))
    assert len(first) == 9 and rows(stored.table_constraint_report(spark, odd, root=scratch)) == first
    kept = spark.read.parquet(f"{scratch}/table_constraint_report")
    assert kept.count() == 18 and kept.where("run_date is null").isEmpty()


def test_match_join_uses_the_buckets(spark, odd, scratch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.match_medal_join(spark, odd, root=scratch)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert rows(joined) == rows(matches.match_medal_join(spark, odd))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_runs_and_stretches_do_not_depend_on_slices(spark, monkeypatch):
    data = [(k, i, (i * i * (k + 3)) % 7 < 4 if (i + k) % 11 else None) for k in range(3) for i in range(200 * k + 5)] + [(None, 1, True)]
    df = spark.createDataFrame(data, "k int, n int, won boolean")
    won = F.coalesce("won", F.lit(False))
    best, streak = {}, {}
    for k in (0, 1, 2, None):
        flags = [bool(w) for key, _, w in data if key == k]
        best[k] = (len(flags), max(sum(flags[i : i + 9]) for i in range(len(flags))))
        streak[k] = max(len(run) for run in "".join("x" if f else " " for f in flags).split())
    for size, slice_by in ((20_000, None), (9, F.floor(F.col("n") / 13)), (25, F.floor(F.col("n") / 2))):
        monkeypatch.setattr(sequences, "STRETCH_ROWS", size)
        got = sequences.best_rolling_window(df, "k", ["n"], won, 9, slice_by).collect()
        assert {r.k: (r.games_played, r.max_wins) for r in got} == best
        assert {r.k: r.longest_streak for r in sequences.longest_streak(df, "k", ["n"], F.col("won"), slice_by).collect()} == streak
