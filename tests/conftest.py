from __future__ import annotations

import pytest

from rowpress.session import build_session
from tests import odd_site
from tests.helpers import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time to expose unintended timestamp shifts."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Thousands of tiny jobs run faster without the JVM's slower, optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.driver.memory": "2g",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["odd", "empty", "sample"])
def data_dir(request, spark, tmp_path_factory) -> str:
    """Return a folder of site tables: handwritten edge cases, empty tables or the generated sample."""
    if request.param == "sample":
        return sample_dir("sf0.001")
    folder = tmp_path_factory.mktemp(request.param)
    odd_site.write_tables(
        folder, odd_site.generate_tables() if request.param == "odd" else {}
    )
    return str(folder)
