"""The flagship plan: no Cartesian product, no nested-loop join, no Python stage, pruned scans."""

import pytest

from terrascreen.plans import proximity


def test_flagship_plan_shape(spark, sf001):
    df = proximity.transmission_proximity(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    # The attribute scan of the parcels reads only the columns the result needs.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "parcels" in line]
    assert scans and all("source_file" not in s and "loaded_at" not in s for s in scans)


def _below(plan: str, operator: str) -> str:
    """The part of a printed plan under the first line that holds ``operator``."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if operator in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    end = next((i for i in range(at + 1, len(lines)) if depth(lines[i]) <= depth(lines[at])), len(lines))
    return "\n".join(lines[at + 1 : end])


def test_stored_layers_are_joined_where_they_lie(spark, sf001, tmp_path):
    from terrascreen.sources.curve_layers import open_curve_layers
    from terrascreen.sources.tables import read_table

    parcels, lines = read_table(spark, sf001, "parcels"), read_table(spark, sf001, "tx_lines")
    proximity.screening_layers(parcels, lines, f"{tmp_path}/layers")
    layers = open_curve_layers(spark, f"{tmp_path}/layers")  # as a later run does
    for miles in (1.0, 0.4):
        got = proximity.stored_proximity(layers, miles)
        want = proximity.transmission_proximity(spark, sf001, miles)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    with pytest.raises(ValueError, match="1.00 miles"):
        proximity.stored_proximity(layers, 2.0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = proximity.stored_proximity(layers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    below = _below(plan, "SortMergeJoin [cell")
    assert "FileScan" in below and "Exchange" not in below


def test_only_needed_columns_move_before_parsing(spark, sf001):
    from terrascreen.plans.layers import parcel_layer
    from terrascreen.sources.tables import read_table

    plan = parcel_layer(read_table(spark, sf001, "parcels")).select("parcel_key", "geom")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert scan.split("ReadSchema: ")[1] == "struct<parcel_key:bigint,geom_as_wkt:string>"


def test_parcels_move_once_to_meet_their_lines(spark, sf001, monkeypatch):
    from terrascreen.operators import proximity as operators
    from terrascreen.sources.tables import read_table

    plans, store = [], operators.stored

    def keep_plan(df, label, settings=None):
        before = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        for name, value in before.items():
            spark.conf.set(name, value)
        return store(df, label, settings)

    monkeypatch.setattr(operators, "stored", keep_plan)
    proximity.transmission_proximity_frames(read_table(spark, sf001, "parcels"), read_table(spark, sf001, "tx_lines"))
    (plan,) = plans
    moved = [line for line in plan.splitlines() if " Exchange " in f" {line.lstrip(' :+-')}" and "RoundRobin" not in line]
    # Boxes, segments (for the first and the final search), pairs and edges.
    assert len(moved) == 5 and "Broadcast" not in plan


def test_parcels_are_not_sent_to_every_task(spark, sf001):
    # A few columns of a large table look small to Spark, which would gather them on the driver.
    for job in (proximity.transmission_proximity, proximity.nearest_line_all):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        lines = plan.splitlines()
        sent = [_below("\n".join(lines[i:]), "BroadcastExchange") for i, line in enumerate(lines) if "BroadcastExchange" in line]
        assert not any("parcel_key" in part for part in sent)
