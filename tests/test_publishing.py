"""Publishing steps: what lands in the topics and the cache is what the jobs return."""

from __future__ import annotations

import json

from pyspark.errors import StreamingQueryException

from tests.test_lake import FileClient
from tidemark import tables
from tidemark.plans import ingest, lake, queries
from tidemark.sources import quarantine, topics


def _rows(df):
    return sorted(map(str, df.collect()))


def test_feeds_are_published_and_decode_back(spark, data_root, tmp_path):
    folder, target = f"{data_root}/sf0.001", str(tmp_path)
    first = ingest.publish_feeds(spark, folder, landing_folder=target)
    count = first.count()
    assert {r["topic"] for r in first.select("topic").distinct().collect()} == set(ingest.TOPICS.values())
    again = ingest.publish_feeds(spark, folder, landing_folder=target)
    assert again.count() == again.select("topic", "partition", "offset").distinct().count() == 2 * count
    trades = ingest.trade_ingest(spark, folder, landing_folder=f"{target}/own")
    assert _rows(trades) == _rows(ingest._trades(spark, folder))
    assert topics.read_topic(spark, f"{target}/own/{ingest.TOPICS['trades']}").count() == trades.count()
    members = set(json.loads(first.where("topic = 'news_topic'").first()["value"]))
    assert members == {"title", "description", "url", "source", "published_at", "ingestion_time"}


def test_alerts_are_published(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    got = lake.alert_messages(spark, folder, landing_folder=str(tmp_path))
    landed = topics.read_topic(spark, f"{tmp_path}/{lake.ALERT_TOPIC}")
    assert got.count() == landed.select("partition", "offset").distinct().count() == lake.lake_alerts(spark, folder).count()


def test_cache_entries_are_set(spark, data_root, tmp_path):
    target = str(tmp_path)
    entries = lake.cache_entries(spark, f"{data_root}/sf0.001", client_factory=lambda: FileClient(target))
    written = [json.loads(line)[0] for file in tmp_path.iterdir() for line in file.read_text().splitlines()]
    assert sorted(written) == sorted(r["key"] for r in entries.collect())


def test_jobs_read_only_what_they_use(spark, data_root):
    folder = f"{data_root}/sf0.001"

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    bars = plan(queries.trade_bars(spark, folder))
    assert "ReadSchema: struct<value:binary>" in bars and "ingestion_time" not in bars and "trade_id" not in bars
    for view in (lake.market_risk_signals, lake.asset_sentiment):
        assert "sample_headline" not in plan(view(spark, folder)) and "macro_snapshot" not in plan(view(spark, folder))


def test_published_and_quarantined_input_is_the_whole_input(spark, data_root, tmp_path):
    for name in ("sf0.01", "odd"):
        folder, rejects = f"{data_root}/{name}", str(tmp_path / name)
        frames = tables.load(spark, folder, "exchange_frames")
        symbols = [r[0] for r in ingest.normalize_trades(spark, folder).select("symbol").distinct().collect()]
        published = ingest.trade_ingest(spark, folder, symbols, quarantine_folder=rejects)
        responses = tables.load(spark, folder, "news_responses")
        articles = ingest.news_ingest(spark, folder, quarantine_folder=rejects)
        ingest.macro_ingest(spark, folder, quarantine_folder=rejects)

        held = quarantine.read_quarantine(spark, rejects).cache()
        trades = held.where("feed = 'trades'").select("received_at", "payload", "reason")
        assert _rows(trades) == _rows(ingest.rejected_trade_frames(spark, folder).withColumnRenamed("frame", "payload"))
        assert published.count() + trades.count() == frames.count()
        news = held.where("feed = 'news'").select("received_at", "payload", "reason")
        listed = ingest.rejected_news_responses(spark, folder).toDF("received_at", "payload", "reason")
        assert _rows(news) == _rows(listed)
        accepted = responses.withColumnRenamed("body", "payload").join(news, "payload", "left_anti")
        assert articles.count() == sum(len(json.loads(r["payload"]).get("articles") or []) for r in accepted.collect())
        bodies = tables.load(spark, folder, "macro_responses").collect()
        macro = held.where("feed = 'macro'").collect()
        assert {r["reason"] for r in macro} <= {"not_json", "no_observations"}
        for r in macro:
            assert r["reason"] == "not_json" or "observations" not in json.loads(r["payload"])
        assert len(macro) < len(bodies)


def test_nothing_quarantined_yet(spark, tmp_path):
    assert quarantine.read_quarantine(spark, str(tmp_path / "none")).count() == 0


def test_appends_are_numbered_and_a_repeated_batch_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("k", str(i)) for i in range(6)], "key string, value string").repartition(2)
    for _ in range(5):
        topics.publish(rows, "t", folder=str(tmp_path))
    for _ in range(3):
        topics.publish(rows, "t", folder=str(tmp_path), batch="stream-0")
    landed = topics.read_topic(spark, f"{tmp_path}/t")
    assert landed.count() == landed.select("partition", "offset").distinct().count() == 36
    numbers = {r[0] >> topics.PLACE_BITS for r in landed.select("offset").collect()}
    assert numbers == set(range(6))


def test_a_batch_that_runs_again_publishes_its_alerts_once(spark, tmp_path):
    """A query fails after its first batch was published, and runs that batch again when it is restarted."""
    rows = spark.createDataFrame([("k", "v")], "key string, value string")
    rows.write.parquet(str(tmp_path / "source" / "0"))
    failures = [True]

    def write(batch, batch_id):
        topics.publish(batch, "alerts", folder=str(tmp_path), batch=topics.batch_name(batch.sparkSession, batch_id))
        if failures:
            failures.pop()
            raise RuntimeError("stopped on purpose")

    for _ in range(2):
        stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "source" / "*"))
        query = stream.writeStream.foreachBatch(write).option("checkpointLocation", str(tmp_path / "checkpoint")).start()
        try:
            query.processAllAvailable()
        except StreamingQueryException:
            assert not failures
        finally:
            query.stop()
    assert topics.read_topic(spark, f"{tmp_path}/alerts").count() == 1
