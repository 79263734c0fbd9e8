"""A stopped month end leaves the published tables as they were."""

from __future__ import annotations

import pytest

from modelpoints.config import RunConfig
from modelpoints.plans import model_points


def test_a_stopped_run_keeps_the_old_month(spark, tmp_path, monkeypatch):
    out = str(tmp_path)

    def run(value, stops=False):
        """A made-up month end with one table."""
        def month_end(spark, tables_dir, folder, cfg):
            spark.range(value).write.parquet(f"{folder}/points")
            if stops:
                raise RuntimeError("stopped")
            return {"points": f"{folder}/points"}

        monkeypatch.setattr(model_points, "month_end_run", month_end)
        return model_points.publish_month_end(spark, "", out, RunConfig(period=201902))

    def current():
        return spark.read.parquet(model_points.published_tables(spark, out, 201902)["points"]).count()

    run(1)
    with pytest.raises(RuntimeError, match="stopped"):
        run(2, stops=True)
    assert current() == 1
    run(3)
    assert current() == 3
    assert model_points.published_tables(spark, out, 201901) is None
