import pytest

from tests.samples import generate_messy_tables, write_data_folder
from tests.support import LARGE_DATA_CONF, override_conf, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(params=["small", "as_if_huge"])
def any_scale(request, spark):
    """Run a test twice: with the default config, and with group splitting, hot key salting and no broadcasts."""
    with override_conf(spark, LARGE_DATA_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def messy_folder(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
