"""Refreshing stored tables from releases of hand-made rows."""
from sitecover.session import scratch_path
from tests.helpers import observation, observation_log


FIRST = [observation(11, 1, "2019-05-01", "G1"), observation(12, 1, "2020-05-01", "G2"),
         observation(13, 2, "2019-05-01"), observation(14, 2, "2020-05-01")]


def test_unreadable_rows_are_left_out_of_every_build(spark):
    from sitecover.plans import build

    data = scratch_path(spark, "log")
    rows = FIRST + [observation(31, 4, "2019-05-01", latitude="unreadable"), observation(32, 4, "2020-05-01", latitude="unreadable")]
    observation_log(spark, rows).write.parquet(f"{data}/observations.parquet")
    stored = sorted(build.frequency_build(spark, data).collect())
    assert stored == sorted(build.frequency_rows(spark, data).collect())
    assert {r.locality_id for r in stored} == {1, 2}
    assert build.validate_observations(spark, data).count() == 2
