import pytest

from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillwise-tests", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
