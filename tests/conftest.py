"""Query tests run on every export in ``TEST_EXPORTS``: subdirectories of ``TEST_DATA_DIR``, "awkward" or "empty"."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfwise.session import build_session
from shelfwise.sources.feeds import Feed, Format
from shelfwise.sources.snapshot import Snapshot
from shelfwise.sources.warehouse import Warehouse
from tests.support import awkward
from tests.support.exports import Export, collect_dicts, write_export

EXPORTS = os.environ.get("TEST_EXPORTS", "sf0.01,awkward,empty").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("sql")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> Export:
    return write_export(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=EXPORTS)
def export(request, tmp_path_factory) -> Export:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_export")
    if request.param == "empty":
        return write_export(tmp_path_factory.mktemp("empty"), {})
    return Export(request.getfixturevalue("samples") / request.param)


@pytest.fixture(scope="session")
def _query_runs(request, spark, export):
    """Submit all selected queries concurrently, since each spends most of its time waiting on small exports."""
    selected = (
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(
                lambda query=query: collect_dicts(query(spark, str(export.folder)))
            )
            for query in dict.fromkeys(filter(None, selected))
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(_query_runs, query: Callable) -> list[dict]:
    """Return the rows produced by the test's ``query`` for the current export."""
    return _query_runs[query].result()


@pytest.fixture
def snapshot(spark, awkward_export) -> Snapshot:
    return Snapshot(spark, str(awkward_export.folder))


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def land(tmp_path) -> Callable[..., Feed]:
    """Provide a function that writes lines to a file such as ``users/users_1.csv`` and returns its directory's feed."""

    def write_feed_file(name: str, *lines: str | bytes | dict) -> Feed:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        texts = (json.dumps(line) if isinstance(line, dict) else line for line in lines)
        path.write_bytes(
            b"".join(
                (text.encode() if isinstance(text, str) else text) + b"\n"
                for text in texts
            )
        )
        return Feed(str(path.parent), Format(path.suffix[1:]))

    return write_feed_file


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
