"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid

import pytest

from tests.odd_rows import write_tables_with_edge_cases
from wakeline.scratch import CHECKPOINT_SETTING
from wakeline.session import build_session

# The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with task retries and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # Above this limit Spark immediately evicts skipped stages, which rows_read also needs.
            "spark.ui.retainedStages": "100000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables by disabling broadcasts and partition coalescing."""
    monkeypatch.setattr("wakeline.operators.lookups.MAX_BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def as_if_on_a_cluster(spark, monkeypatch):
    """Patch in a cluster master URL so that the checkpoint directory acts as a network mount."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")


@pytest.fixture(scope="session")
def store_root(spark, tmp_path_factory):
    """Return the directory backing the Spark-only ViewFS mount ``/shared`` (URI host optional)."""
    root = tmp_path_factory.mktemp("store")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for host in ("store", "default"):
        hadoop_conf.set(f"fs.viewfs.mounttable.{host}.link./shared", root.as_uri())
    return root


@pytest.fixture
def checkpoint_in_store(spark, store_root, as_if_on_a_cluster, monkeypatch):
    """Yield a function that redirects checkpoints to ViewFS and returns the local backing path."""
    # Use a substitute config key, since the real one cannot be changed on a running session.
    override_key = "spark.wakeline.test.checkpointDir"
    dir_name = uuid.uuid4().hex

    def redirect_checkpoints(base_uri: str = "viewfs://store/shared"):
        spark.conf.set(override_key, f"{base_uri}/{dir_name}")
        monkeypatch.setattr("wakeline.scratch.CHECKPOINT_SETTING", override_key)
        return store_root / dir_name

    yield redirect_checkpoints
    spark.conf.unset(override_key)
    spark.sparkContext.setCheckpointDir(spark.conf.get(CHECKPOINT_SETTING))


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and returns its Spark stage metrics."""
    sc = spark.sparkContext

    def collect_stage_metrics(action) -> list:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        scala_sc = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        scala_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return [
            scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
        ]

    return collect_stage_metrics


@pytest.fixture
def rows_read(stages_of):
    """Return a function that runs an action and counts the rows its tasks read from files."""
    return lambda action: sum(stage.inputRecords() for stage in stages_of(action))


@pytest.fixture(scope="session")
def plain_tables_dir():
    """Return the path to the medium sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables_dir():
    """Return the path to the largest sample dataset, which has enough vessels for model tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tables_dir(plain_tables_dir, tmp_path_factory):
    """Return the path to a copy of the medium sample dataset with edge-case rows added."""
    output_dir = str(tmp_path_factory.mktemp("tables"))
    write_tables_with_edge_cases(plain_tables_dir, output_dir)
    return output_dir
