"""Publishing builds independent tables side by side."""

import threading

from civiclake.plans import publish
from civiclake.plans.jobs import JOBS


def test_tables_are_published_side_by_side(spark, data_dir, work_dir, monkeypatch):
    both, whole = threading.Barrier(2, timeout=60), publish.documented_publish

    def together(*args):
        both.wait()  # fails unless a second table is being published
        whole(*args)

    monkeypatch.setattr(publish, "JOBS", {name: JOBS[name] for name in ("procedures", "procedure_agencies")})
    monkeypatch.setattr(publish, "documented_publish", together)
    found = publish.publish_all(spark, f"{data_dir}/sf0.001", work_dir).select("table_name", "rows").distinct().collect()
    assert len(found) == 2 and all(r.rows > 0 for r in found)
