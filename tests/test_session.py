"""Settings that jobs make in a session."""

from feedrank.session import ARROW_BATCH_BYTES, ship_package


def test_arrow_batches_are_small_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    ship_package(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "8m"
    session.conf.set(ARROW_BATCH_BYTES, "32m")
    ship_package(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "32m"
