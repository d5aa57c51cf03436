"""Published versions of the lake: all tables together, earlier ones kept and restored."""

from __future__ import annotations

import pytest

from dabbalake import jobs
from dabbalake.plans import versions
from dabbalake.plans.refresh import TABLES


def test_readers_see_whole_versions(spark, data_dir, tmp_path):
    lake = str(tmp_path / "lake")
    raws = {t: jobs.read_raw(spark, f"{data_dir}/sf0.001", t) for t in TABLES}
    with pytest.raises(ValueError):
        versions.read(spark, lake)
    versions.publish(spark, {t: raw.where("batch < '20250701'") for t, raw in raws.items()}, lake)
    first = {name: sorted(map(str, table.collect())) for name, table in versions.read(spark, lake).items()}
    assert len(first) == 10

    broken = raws | {"payments": raws["payments"].drop("amount")}
    with pytest.raises(Exception):
        versions.publish(spark, broken, lake)
    assert {name: sorted(map(str, table.collect())) for name, table in versions.read(spark, lake).items()} == first

    assert versions.publish(spark, raws, lake) == 2
    orders = ("processed", "orders")
    assert versions.read(spark, lake)[orders].count() > versions.read(spark, lake, 1)[orders].count() == len(first[orders])
    versions.make_current(spark, lake, 1)
    assert {name: sorted(map(str, table.collect())) for name, table in versions.read(spark, lake).items()} == first
    assert {(r.version, r.is_current) for r in versions.versions(spark, lake).collect()} == {(1, True), (2, False)}
    with pytest.raises(ValueError):
        versions.make_current(spark, lake, 3)
