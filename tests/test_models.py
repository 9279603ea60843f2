from playmart.plans import models


def test_heavy_listener_gets_all_suggestions(spark):
    """Made-up plays: listener 0 knows 45 of 60 songs, the others a few each."""
    plays = [(0, f"S{s:02}") for s in range(45)] + [(u, f"S{(u * 7 + s * 3) % 60:02}") for u in range(1, 40) for s in range(6)]
    got = models.song_recommendations_from(spark.createDataFrame(plays, "user_id int, song_id string"), k=10).collect()
    played = set(plays)
    by_user = {u: [r for r in got if r["user_id"] == u] for u in range(40)}
    assert all(len(rows) == 10 for rows in by_user.values())
    assert not any((r["user_id"], r["song_id"]) in played for r in got)


def test_heavy_listener_gets_the_best_unplayed_songs(spark, monkeypatch):
    """Made-up plays: every listener's suggestions are the best of all songs that they don't know."""
    kept = []
    fit = models.ALS.fit
    monkeypatch.setattr(models.ALS, "fit", lambda self, data: kept.append((fit(self, data), data)) or kept[-1][0])
    plays = [(0, f"S{s:03}") for s in range(100)] + [(u, f"S{(u * 7 + s * 3) % 200:03}") for u in range(1, 60) for s in range(12)]
    got = models.song_recommendations_from(spark.createDataFrame(plays, "user_id int, song_id string"), k=10).where("user_id IN (0, 5)").collect()
    model, ratings = kept[0]
    known = {(r.user_id, r.item) for r in ratings.collect()}
    for r in model.recommendForAllUsers(200).where("user_id IN (0, 5)").collect():
        best = [x.rating for x in r.recommendations if (r.user_id, x.item) not in known][:10]
        own = sorted((x for x in got if x["user_id"] == r.user_id), key=lambda x: x["rank"])
        assert [round(x["score"], 5) for x in own] == [round(x, 5) for x in best]
