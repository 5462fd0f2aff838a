import duckdb
import pytest
from hypothesis import settings

# Disable the per-example deadline because Spark may be busy in the background.
settings.register_profile("corpus", deadline=None, database=None)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir) -> duckdb.DuckDBPyConnection:
    """Load the sample corpus tables into DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.execute(f"CREATE TABLE {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection
