import os
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tastemesh.session import build_session
from tests import sample_data

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def frame_recording():
    """Patch Spark so `recorded_frames` captures every written or collected DataFrame, including in micro-batches."""
    from tests.support import RECORDER

    def with_recording(action):
        def wrapper(df):
            RECORDER.get()(df)
            return action(df)

        return wrapper

    def foreach_batch_in_context(
        writer, process_batch, original_foreach_batch=DataStreamWriter.foreachBatch
    ):
        context = copy_context()
        return original_foreach_batch(
            writer, lambda *args: context.run(process_batch, *args)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_recording(DataFrame.write.fget))
        )
        for name in ("collect", "count", "toArrow"):
            patch.setattr(DataFrame, name, with_recording(getattr(DataFrame, name)))
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_in_context)
        yield


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to data directories: two from TEST_DATA_DIR and three generated for the tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    data_root = Path(os.environ["TEST_DATA_DIR"])
    data_dirs = {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
    }
    generated_datasets = {
        "awkward": (sample_data.edge_case_rows(), data_dirs["small"]),
        "skewed": (sample_data.skewed_rows(), None),
        "empty": ({}, None),
    }
    for name, (rows, base_dir) in generated_datasets.items():
        data_dirs[name] = sample_data.write_tables(
            tmp_path_factory.mktemp(name), rows, base_dir
        )
    return data_dirs


@pytest.fixture(scope="module")
def outcomes(request, compute):
    """Run the module's `compute` concurrently for all selected test cases, since small Spark jobs are mostly idle."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(compute, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, outcomes):
    """Return the result of the module's `compute` for this test's parameters."""
    return outcomes[request.node].result()
