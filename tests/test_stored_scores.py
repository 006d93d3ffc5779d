"""Scores are kept by text: known texts are not scored again, and a changed lexicon scores all of them."""

import datetime as dt

import pytest

from quillcast.operators import text
from quillcast.plans import news, panel
from quillcast.sources.tables import SCHEMAS, read_table

DAY = dt.datetime(2025, 3, 4, 12)


@pytest.fixture()
def scored_texts(monkeypatch):
    """How many rows each call to the scorer got."""
    calls, score = [], text.score_texts
    monkeypatch.setattr(text, "score_texts", lambda df, *a, **k: calls.append(df.count()) or score(df, *a, **k))
    return calls


def article(i, said, day=DAY, topic="t"):
    return (i, topic, "2025-03-04T10:00:00Z", said, "", "", "", 3, "daily", day)


def test_each_text_is_scored_once_by_lexicon(spark, scratch, scored_texts):
    lexicon = spark.createDataFrame([("gain", 2.0, "word"), ("loss", -2.0, "word")], SCHEMAS["lexicon"])
    rows = [article(1, "a gain"), article(1, "a gain"), article(2, "a gain", topic="u"), article(3, "A gain "), article(4, "a loss"), article(5, " "), article(6, None)]

    def store(tables):
        got = news.article_score_store(spark, tables).collect()
        assert len(got) == len({r.abstract for r in got})
        return {r.abstract: (round(r.compound, 4), r.articles, r.first_fetched) for r in got}

    def land(rows, words=lexicon):
        spark.createDataFrame(rows, SCHEMAS["articles"]).write.mode("overwrite").parquet(f"{scratch}/articles.parquet")
        words.write.mode("overwrite").parquet(f"{scratch}/lexicon.parquet")
    up, down = 0.4588, -0.4588
    land(rows[:2])
    assert store(scratch) == {"a gain": (up, 1, DAY)} and scored_texts == [2]
    earlier = DAY - dt.timedelta(1)
    land([*rows, article(7, "a loss", earlier)])
    whole = {"a gain": (up, 2, DAY), "A gain ": (up, 1, DAY), "a loss": (down, 2, earlier)}
    assert store(scratch) == whole and scored_texts == [2, 3]
    assert store(scratch) == whole and scored_texts == [2, 3]
    land(rows[:2], lexicon.where("token = 'loss'"))
    assert store(scratch) == {"a gain": (0.0, 1, DAY)} and scored_texts == [2, 3, 2]


def test_a_second_panel_scores_nothing(spark, sf001, scored_texts):
    first = sorted(panel.trading_day_panel(spark, sf001).collect())
    del scored_texts[:]
    assert sorted(panel.trading_day_panel(spark, sf001).collect()) == first and not scored_texts


def test_stored_scores_equal_direct_ones(spark, odd):
    direct = news.scored_articles(read_table(spark, odd, "articles"), read_table(spark, odd, "lexicon"))
    assert sorted(map(str, direct.select("article_id", "topic", "compound").collect())) == sorted(map(str, news.document_sentiment_score(spark, odd).collect()))
