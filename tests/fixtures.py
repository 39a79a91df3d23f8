"""Small hand-made tables for the semantic cases.  All names, texts and
times are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from chorus import schemas


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def rows_of(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def golden_comments(spark: SparkSession) -> DataFrame:
    data = [
        ("c1", "alpha", "Ann", "2017-01-01 00:00:00", "the CIA said so"),
        ("c2", "alpha", "Ann", "2017-01-02 10:15:00", "cia at the start"),
        ("c3", "alpha", "bob", "2017-01-02 10:45:00", "both cia and fbi here"),
        ("c3", "alpha", "bob", "2017-01-02 10:45:00", "both cia and fbi here"),
        ("c4", "beta", "Ann", "2017-01-02 23:59:59", "more cia talk"),
        ("c5", "beta", None, "2017-01-04 08:00:00", "only fbi here"),
        ("c6", "alpha", "bob", "2017-12-27 12:00:00", "late cia news"),
        ("c7", "beta", "bob", "2017-01-04 09:00:00", None),
    ]
    return rows_of(spark, schemas.COMMENTS, [
        dict(id=i, subreddit=s, author=a, created_utc=at(t), body=b) for i, s, a, t, b in data])


def golden_history(spark: SparkSession) -> DataFrame:
    data = [
        ("c1", "alpha", "Ann", "2017-01-01 00:00:00"),
        ("c2", "alpha", "Ann", "2017-01-02 10:15:00"),
        ("h1", "gamma", "Ann", "2017-01-07 23:30:00"),
    ]
    return rows_of(spark, schemas.USER_COMMENTS, [
        dict(id=i, subreddit=s, author=a, created_utc=at(t)) for i, s, a, t in data])


def golden_communities(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("alpha",), ("beta",)], schemas.COMMUNITIES)
