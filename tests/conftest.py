import pytest

from shelfrank.operators.ordering import LARGE_GROUP_CONFIG_KEY
from shelfrank.plans.features import write_training_splits
from tests.made_up_shop import write_synthetic_shop
from tests.support import get_sample_folder, start_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_shop():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_synthetic_shop(tmp_path_factory.mktemp("odd-shop"))


@pytest.fixture(scope="session")
def odd_splits(spark, odd_shop, tmp_path_factory):
    """Write training splits for the synthetic edge-case shop and return their directory."""
    output_dir = str(tmp_path_factory.mktemp("odd-splits"))
    write_training_splits(spark, odd_shop, output_dir)
    return output_dir


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "cut"])
def either_way(request, configure):
    """Run a test twice: with each group in one task, and with groups over 15 rows split up."""
    if request.param == "cut":
        configure(LARGE_GROUP_CONFIG_KEY, 15)
        configure("spark.sql.adaptive.coalescePartitions.enabled", False)
