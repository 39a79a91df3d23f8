"""The text of the CSV export."""

from __future__ import annotations

from chorus.operators.tweets import EXPORT_COLUMNS
from chorus.sources.export import EXPORT_SCHEMA, read_tweets_csv, write_tweets_csv


def test_empty_fields_are_written_bare_and_come_back_empty(spark, tmp_path):
    row = ("ann", 1483228800.0, "en", 1, 2, None, "", "", "made up, with a comma")
    flat = spark.createDataFrame([row], EXPORT_SCHEMA).coalesce(1)
    write_tweets_csv(flat, str(tmp_path / "out"))
    lines = [x for f in (tmp_path / "out").glob("part-*") for x in f.read_text().splitlines()]
    assert lines == [",".join(EXPORT_COLUMNS), 'ann,1483228800.0,en,1,2,,,,"made up, with a comma"']
    assert [tuple(r) for r in read_tweets_csv(spark, str(tmp_path / "out")).collect()] == [row]
