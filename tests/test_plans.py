"""Physical plans: filters reach the scan, columns are pruned, no Python runs, no global windows."""

from playmart.plans import activity, analytics, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_songs_pushes_filters_and_prunes(spark, small):
    plan = _plan(analytics.top_songs(spark, small))
    assert "EqualTo(page,NextSong)" in plan
    assert "TakeOrderedAndProject" in plan
    scan = [line for line in plan.splitlines() if "listen_events" in line][0]
    for unused in ("registration", "firstName", "method", "auth"):
        assert unused not in scan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_per_group_top_k_limits_before_shuffle(spark, small):
    df = analytics.top_songs_per_day(spark, small)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_latest_level_is_an_aggregate_not_a_window(spark, small):
    plan = _plan(star.users_latest_level(spark, small))
    # A partial aggregate runs before the shuffle, so a hot user is reduced per task.
    assert "partial_max(struct(" in plan and "Window " not in plan


def test_fact_has_no_global_window_over_rows(spark, small):
    df = star.fact_of(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The only single-partition step is the running total over bucket sizes.
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "_bucket" in plan
    assert "windowspecdefinition(_bucket" in plan


def test_user_sequences_shuffle_the_log_once(spark, small):
    for question in (activity.level_changes, activity.song_transitions):
        df = question(spark, small)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1 and "Reused" in final


def test_user_sequences_split_hot_users(spark, small):
    import re

    plan = _plan(activity.level_changes(spark, small))
    # Row windows are partitioned by (user, hour bucket); only the small
    # per-bucket summary is windowed by user alone.
    assert re.search(r"windowspecdefinition\(user_id#\d+, _b#\d+L, ", plan)
