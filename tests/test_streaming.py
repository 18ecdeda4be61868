"""Tests for the streaming jobs: cache usage, incremental writes and checkpoint validation."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tailwatch.jobs.archive import READINGS
from tailwatch.models.registry import get_current_model
from tailwatch.plans.labeling import TRAINING_TABLE_SQL
from tailwatch.plans.scoring import SCORE_REQUESTS_SQL
from tailwatch.plans.sensors import SENSOR_LINE_REJECTS_SQL
from tailwatch.sources.inputs import read_stream
from tailwatch.streaming import interruptions, scoring, sensors
from tests import datasets
from tests.support import make_arrow_table, parse_timestamp, make_input_df


class LandingZone:
    """Landing directories for incoming Parquet files, one per input table."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def folder(self, table):
        path = self.root / table
        path.mkdir(parents=True, exist_ok=True)
        return path

    def deliver(self, table, rows):
        folder = self.folder(table)
        pq.write_table(make_arrow_table(table, rows), folder / ".incoming")
        (folder / ".incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")

    def stream(self, table):
        return read_stream(self.spark, table, str(self.folder(table)))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def cached_share(spark, landing, monkeypatch):
    """Write large sensor files and return a callable giving peak cache size relative to their text size."""
    content = "ts;channel;value\n" + f"2024-03-01 12:00:00;{'x' * 5000};1\n" * 20
    files = [
        (f"f{i}-XY-AAA.csv", 1, parse_timestamp("2024-03-02"), content + "\n" * i)
        for i in range(20)
    ]
    landing.deliver("sensor_files", files)

    def get_cached_rdd_sizes():
        infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in infos}

    df_class = type(spark.range(0))
    initial_rdds = get_cached_rdd_sizes()
    cache_sizes = [0]
    original_unpersist = df_class.unpersist

    def measure_and_unpersist(df):
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in initial_rdds
            )
        )
        return original_unpersist(df)

    monkeypatch.setattr(df_class, "unpersist", measure_and_unpersist)
    return lambda: max(cache_sizes) / (len(files) * len(content))


def test_sensor_ingest_does_not_cache_raw_content(store, landing, cached_share):
    sensors.start_sensor_ingest(
        store, landing.stream("sensor_files")
    ).awaitTermination()
    assert store.read(READINGS).count() == 400
    assert cached_share() < 0.1


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "table", [sensors.LIVE_MEANS, scoring.FLEET_STATUS], ids=lambda t: t.name
)
def test_single_flight_update_rewrites_one_bucket_file(
    spark, store, golden, landing, table
):
    aircraft_ids = [f"XY-{i}" for i in range(99)]
    noon = parse_timestamp("2024-03-01 12:00")
    flights = [
        (f"f-{aircraft_id}.csv", 1, noon, datasets.make_sensor_file((noon, 1)))
        for aircraft_id in aircraft_ids
    ]
    kpis_df = make_input_df(
        spark,
        "aircraft_utilization",
        [(noon.date(), aircraft_id, 1, 1, 0, noon) for aircraft_id in aircraft_ids],
    )
    files_stream = landing.stream("sensor_files")
    data_files = []
    for batch in (flights, flights[:1]):
        landing.deliver("sensor_files", batch)
        if table == sensors.LIVE_MEANS:
            query = sensors.start_daily_means(store, files_stream)
        else:
            query = scoring.start_fleet_status(
                store, files_stream, kpis_df, get_current_model(golden.models)
            )
        query.awaitTermination()
        data_files.append(set(store.read(table).inputFiles()))
    assert len(data_files[0]) == len(data_files[1]) == table.n_buckets
    assert len(data_files[1] - data_files[0]) == 1


def test_store_rejects_stream_from_different_checkpoint(store, landing):
    with store.commit() as commit:
        commit.notes["stream"] = {"query_id": "an earlier query", "batch_id": 5}
    landing.deliver("sensor_files", datasets.GOLDEN_TABLES["sensor_files"])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        sensors.start_closed_days(
            store, landing.stream("sensor_files")
        ).awaitTermination()
