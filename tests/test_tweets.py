"""Tweet flattening and the CSV export round trip.  Messages are made up
for the tests."""

from __future__ import annotations

from chorus import schemas
from chorus.operators.tweets import flatten_tweets
from chorus.session import run_folder
from chorus.sources.export import read_tweets_csv, write_tweets_csv
from tests.fixtures import at


def tweets(spark):
    rows = [
        (1, {"screen_name": "alice"}, at("2017-01-01 00:00:00"), "en", 3, 1, False,
         {"author": {"name": "Bob"}}, {"hashtags": [], "urls": []},
         '  she said "hi", then\nleft  '),
        (2, {"screen_name": "alice"}, at("2017-01-01 00:00:01"), None, 0, 0, True,
         {"author": {"name": "Bob"}}, {"hashtags": [{"text": "ünï"}, {"text": "b"}],
                                       "urls": [{"expanded_url": "https://example.org/x"}, {"expanded_url": None}]},
         "RT @Bob: plain"),
    ]
    return spark.createDataFrame(rows, schemas.TWEETS)


def test_flatten_joins_lists_and_follows_the_retweet_flag(spark):
    flat = {r["created_at_utc"]: r for r in flatten_tweets(tweets(spark)).collect()}
    first, second = flat[1483228800.0], flat[1483228801.0]
    assert first["hashtags"] == "" and first["urls"] == "" and first["retweet_status.author.name"] is None
    assert second["hashtags"] == "ünï b" and second["urls"] == "https://example.org/x"
    assert second["retweet_status.author.name"] == "Bob"
    by_status = flatten_tweets(tweets(spark), retweet_rule="status").collect()
    assert {r["retweet_status.author.name"] for r in by_status} == {"Bob"}


def test_csv_round_trip_keeps_values_exact(spark):
    flat = flatten_tweets(tweets(spark))
    location = f"{run_folder(spark, 'test-csv')}/tweets"
    write_tweets_csv(flat, location)
    back = read_tweets_csv(spark, location)
    assert back.columns == flat.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, flat.collect()), key=str)
    header = spark.read.text(location).first()[0]
    assert header.startswith("author.screen_name,created_at_utc,")
    assert spark.read.text(location).where("value LIKE '%1483228800.0,%'").count() == 1


def test_the_services_json_keeps_the_original_author(spark, tmp_path):
    import json

    from chorus.sources.tables import read_tweets

    message = {"id": 1, "user": {"screen_name": "ann"}, "created_at": "Wed Oct 10 20:19:24 +0000 2018", "text": "made up",
               "retweeted_status": {"user": {"name": "Bob"}}}
    (tmp_path / "t.json").write_text(json.dumps(message) + "\n" + json.dumps(message | {"id": 2, "retweeted_status": None}))
    rows = {r["id"]: r for r in read_tweets(spark, str(tmp_path), fmt="json").collect()}
    assert len(rows) == 2
    first, second = (rows[k] for k in sorted(rows))
    assert first["retweeted_status"]["author"]["name"] == "Bob" and second["retweeted_status"] is None


def test_like_patterns_are_read_in_pairs():
    from chorus.functions.text import like_pattern

    assert like_pattern(r"%a\\b%") == r"%a\\b%" and like_pattern(r"a\b\%") == r"ab\%" and like_pattern("a\\") == "a"
