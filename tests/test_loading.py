"""Normalising, validation, audits and idempotent loads.  Record contents
are made up for the tests, including the deliberately broken ones."""

from __future__ import annotations

from chorus import schemas
from chorus.operators.dedup import audit_counts
from chorus.operators.normalize import normalize_comments
from chorus.operators import schedules, submissions
from chorus.plans.loading import classify, comment_store, load_batch, newest_history
from chorus.operators.normalize import normalize_history
from chorus.session import run_folder
from tests.fixtures import at, rows_of


def raw(spark, rows):
    return rows_of(spark, schemas.RAW_COMMENT, rows)


def test_normalize_cleans_text_times_and_flags(spark):
    df = raw(spark, [
        dict(id="n1", body="a\x00b", edited="false", created_utc=1483228800.0, author="x\x00y"),
        dict(id="n2", edited="true", created_utc=1483228800.0),
        dict(id="n3", edited="1483228800.0"),
        dict(id="n4", edited="0"),
        dict(id="n5", edited=""),
        dict(id="n6", edited=None),
    ])
    out = {r["id"]: r for r in normalize_comments(df).collect()}
    assert out["n1"]["body"] == "ab" and out["n1"]["author"] == "xy"
    assert [out[i]["edited"] for i in ("n1", "n2", "n3", "n4", "n5", "n6")] == [False, True, True, False, False, False]
    assert out["n2"]["author"] is None
    assert normalize_comments(df, missing_author="None").where("id = 'n2'").first()["author"] == "None"
    assert out["n1"]["created_utc"] == at("2017-01-01 00:00:00").replace(tzinfo=None)


def test_epoch_lands_on_sunday_utc_and_saturday_evening_in_new_york(spark):
    df = normalize_comments(raw(spark, [dict(id="e", author="Zed", created_utc=1483228800.0)]))
    utc = [(r["dow"], r["hour"]) for r in schedules.posting_schedule(df, dense=False).collect()]
    ny = [(r["dow"], r["hour"]) for r in schedules.posting_schedule(df, dense=False, tz="America/New_York").collect()]
    assert utc == [(0, 0)] and ny == [(6, 19)]


def test_audit_skips_known_and_repeated_before_validating(spark):
    stored = rows_of(spark, schemas.COMMENTS, [dict(id="c1", subreddit="alpha")])
    batch = normalize_comments(raw(spark, [
        dict(id="c1", subreddit="alpha"), dict(id="n1", subreddit="alpha"), dict(id="n1", subreddit="alpha"),
        dict(id="n2", subreddit="alpha", author="a" * 21), dict(id=None, subreddit="alpha"),
    ]))
    classified = classify(batch, stored, ["id"], schemas.COMMENT_LIMITS)
    counts = {r["status"]: r["n"] for r in audit_counts(classified, ["id"]).collect()}
    assert counts == {"inserted": 1, "skipped": 2, "failed": 2}


def test_load_is_idempotent_and_handles_a_missing_store(spark):
    run = run_folder(spark, "test-load")
    store = comment_store(f"{run}/comments")
    batch = normalize_comments(raw(spark, [
        dict(id="a", subreddit="s", created_utc=1483228800.0, body="first"),
        dict(id="a", subreddit="s", created_utc=1483228800.0, body="first"),
        dict(id="b", subreddit="s", created_utc=1483315200.0, body="x\x00"),
        dict(id="c", subreddit="s" * 51, created_utc=1483315200.0),
        dict(id="d", subreddit="s", created_utc=None),
    ]))
    first = load_batch(batch, store, f"{run}/stage1", schemas.COMMENT_LIMITS,
                       rejected_location=f"{run}/rejected", audit_location=f"{run}/audit")
    assert sorted(r["id"] for r in first.inserted.collect()) == ["a", "b", "d"]
    assert {r["id"]: r["reject_reason"] for r in first.rejected.collect()} == {"c": "too_long:subreddit"}
    again = load_batch(batch, store, f"{run}/stage2", schemas.COMMENT_LIMITS)
    assert again.inserted.count() == 0
    assert {r["status"]: r["n"] for r in again.audit.collect()} == {"inserted": 0, "skipped": 4, "failed": 1}
    assert sorted(r["id"] for r in store.read(spark).collect()) == ["a", "b", "d"]
    assert spark.read.parquet(f"{run}/audit").count() == 3


def test_history_listing_keeps_newest_per_user(spark):
    rows = [dict(id=f"i{k}", author="Pat" if k % 2 else "pat", subreddit="s", created_utc=1483228800.0 + k)
            for k in range(5)]
    kept = newest_history(normalize_history(raw(spark, rows)), n=3)
    assert sorted(r["id"] for r in kept.collect()) == ["i2", "i3", "i4"]


def test_same_second_submissions(spark):
    subs = rows_of(spark, schemas.SUBMISSIONS, [
        dict(id="b2", subreddit="alpha", created_utc=at("2017-03-05 12:00:00")),
        dict(id="a1", subreddit="alpha", created_utc=at("2017-03-05 12:00:00")),
        dict(id="z9", subreddit="alpha", created_utc=at("2017-04-01 00:00:00")),
    ])
    in_range = submissions.submissions_in_range(subs, "2017-03-31 23:59:59", "2017-03-01")
    assert sorted(r["id"] for r in in_range.collect()) == ["a1", "b2"]
    first = submissions.first_submission(subs, "2017-01-01", "2017-12-31 23:59:59").collect()
    assert [(r["subreddit"], r["id"]) for r in first] == [("alpha", "a1")]


def test_run_folders_are_fresh(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_lookback_limits_what_counts_as_stored(spark):
    from chorus.operators.dedup import new_records

    stored = rows_of(spark, schemas.COMMENTS, [dict(id="old", created_utc=at("2016-01-01 00:00:00")),
                                               dict(id="new", created_utc=at("2017-01-01 00:00:00"))])
    incoming = raw(spark, [dict(id="old"), dict(id="new"), dict(id="n1"), dict(id="n1")])
    assert sorted(tuple(r) for r in new_records(incoming, stored).collect()) == [("n1", 2)]
    assert sorted(tuple(r) for r in new_records(incoming, stored, lookback=1).collect()) == [("n1", 2), ("old", 1)]


def test_by_author_accepts_a_table_of_users(spark):
    from chorus.operators.profiles import by_author
    from tests.fixtures import golden_comments

    users = spark.createDataFrame([("ANN",), (None,)], "author string")
    assert sorted(r["id"] for r in by_author(golden_comments(spark), users).collect()) == ["c1", "c2", "c4"]


def test_json_tweets_in_the_service_layout(spark, tmp_path):
    from chorus.sources.tables import read_tweets

    # A made-up message in the service's own JSON layout.
    path = tmp_path / "tweets.json"
    path.write_text('{"id": 7, "user": {"screen_name": "carol"}, "created_at": "Sun Jan 01 00:00:00 +0000 2017", '
                    '"lang": "en", "favorite_count": 1, "retweet_count": 0, "retweeted": false, '
                    '"entities": {"hashtags": [{"text": "x"}], "urls": []}, "text": "hello"}\n')
    df = read_tweets(spark, str(path), users=["carol"], fmt="json")
    row = df.first()
    assert row["author"]["screen_name"] == "carol"
    assert row["created_at"] == at("2017-01-01 00:00:00").replace(tzinfo=None)


def test_submission_and_history_reruns_append_nothing(spark, data_root):
    from chorus.operators.normalize import normalize_submissions
    from chorus.plans.loading import history_store, submission_store
    from chorus.sources.tables import load, table_path

    folder = f"{data_root}/sf0.01"
    run = run_folder(spark, "test-rerun")
    subs = submission_store(f"{run}/submissions", [table_path(folder, "submissions")])
    batch = normalize_submissions(load(spark, folder, "raw_submissions"))
    first = load_batch(batch, subs, f"{run}/s1", schemas.SUBMISSION_LIMITS)
    assert first.inserted.count() > 0
    assert load_batch(batch, subs, f"{run}/s2", schemas.SUBMISSION_LIMITS).inserted.count() == 0

    hist = history_store(f"{run}/user_comments", [table_path(folder, "user_comments")])
    listing = newest_history(normalize_history(load(spark, folder, "raw_history")))
    keys = ("author_key", "id")
    assert load_batch(listing, hist, f"{run}/h1", schemas.HISTORY_LIMITS, keys).inserted.count() > 0
    again = load_batch(listing, hist, f"{run}/h2", schemas.HISTORY_LIMITS, keys)
    assert again.inserted.count() == 0
    counts = {r["status"]: r["n"] for r in again.audit.collect()}
    assert counts["inserted"] == 0 and sum(counts.values()) == listing.count()


def test_impossible_epochs_become_null(spark):
    df = raw(spark, [dict(id="nan", created_utc=float("nan")), dict(id="big", created_utc=1e30),
                     dict(id="ok", created_utc=0.5)])
    out = {r["id"]: r["created_utc"] for r in normalize_comments(df).collect()}
    assert out["nan"] is None and out["big"] is None
    assert out["ok"] == at("1970-01-01 00:00:00.500000").replace(tzinfo=None)


def test_blind_append_keeps_every_valid_row(spark):
    run = run_folder(spark, "test-blind")
    store = comment_store(f"{run}/comments")
    batch = normalize_comments(raw(spark, [dict(id="a", subreddit="s", created_utc=BASE_EPOCH),
                                           dict(id="a", subreddit="s", created_utc=BASE_EPOCH),
                                           dict(id="b", subreddit="s" * 60, created_utc=BASE_EPOCH)]))
    for stage in ("one", "two"):
        load_batch(batch, store, f"{run}/{stage}", schemas.COMMENT_LIMITS, dedup=False)
    assert sorted(r["id"] for r in store.read(spark).collect()) == ["a", "a", "a", "a"]


BASE_EPOCH = 1483228800.0
