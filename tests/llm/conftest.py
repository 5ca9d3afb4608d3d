import pyarrow.parquet as pq
import pytest

from tillwater.llm.rows import BROADCAST_BYTES_CONF


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> list[tuple]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins to exercise the code path used when both sides are large."""
    configure(
        {BROADCAST_BYTES_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
