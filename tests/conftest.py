import os
from collections.abc import Callable, Iterator
from threading import Event, Thread

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import build_session
from ledgerloom.sources.warehouse import Warehouse
from tests.messy import generate_messy_rows
from tests.support import write_tables

# Spark aborts a stage after its fourth failed attempt.
LOSSES = 3


def pytest_sessionstart() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the time zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        # By default Spark retains the last 1,000 query plans in memory.
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        # The bypass shuffle writer creates a file per partition and task, which is slower than sorting a few rows.
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        # The inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=700m -XX:+UseParallelGC",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan(capsys, configure) -> Callable[..., str]:
    """Return a function that captures a DataFrame's physical plan as a string."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def moved(spark) -> Callable[[str], int]:
    """Return a function that reads the delta of an executor metric (e.g. `shuffleBytesWritten`) since test setup."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    metric_names = (
        "shuffleBytesWritten",
        "shuffleRecordsWritten",
        "bytesWritten",
        "recordsRead",
    )
    baseline = {name: registry.counter(name).getCount() for name in metric_names}
    return lambda name: registry.counter(name).getCount() - baseline[name]


@pytest.fixture
def losing_shuffles(spark, configure):
    """Simulate executor loss by unregistering all shuffle output up to `LOSSES` times."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(LOSSES):
            if not stop_event.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
