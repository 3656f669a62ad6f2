"""The forecast of quota breaches is held against what then happened."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from celltraffic.operators.breach_forecast import breach_forecast
from celltraffic.operators.quota import users_over_quota
from celltraffic.schemas import TRAFFIC, USERS
from celltraffic.sources.tables import TableFolder

DAY = date(2025, 6, 8)


def test_forecast_comes_true(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.1")
    over = users_over_quota(t.traffic(), t.users()).where(F.to_date("date") == F.lit(DAY)).select("id", F.lit(1.0).alias("label")).distinct()
    held = breach_forecast(t.traffic(), t.users(), DAY).join(over, "id", "left").fillna(0.0, "label").cache()
    share, mean = held.agg(F.avg("label"), F.avg("probability")).first()
    assert BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(held) >= 0.9
    assert share / 2 < mean < 2 * share


def test_later_traffic_and_odd_users(spark):
    # All rows are made up: "heavy" goes over its quota each day, "light" never does.
    users = spark.createDataFrame([("heavy", "H", "h@x.example", 100), ("light", "L", "l@x.example", 100), ("idle", None, None, 100), ("idle", None, None, 100),
                                   ("free", "F", "f@x.example", None), ("torn", "T", "t@x.example", 1), ("torn", "T", "t@x.example", 2), (None, "N", None, 1)], USERS)
    rows = [(datetime(2025, 6, d, 12), i, "A1", b, "X") for d in range(2, 8) for i, b in (("heavy", 500), ("light", 5), ("light", None), ("free", 9))]
    later = [(datetime(2025, 6, 8, 0), "light", "A1", 10 ** 9, "X"), (None, "light", "A1", 10 ** 9, "X")]
    forecast = breach_forecast(spark.createDataFrame(rows, TRAFFIC), users, DAY)
    # The result can be sent to any executor: it holds no function of the fitted model.
    assert "UDF" not in forecast._jdf.queryExecution().toString()
    found = {r.id: r.probability for r in forecast.collect()}
    again = {r.id: r.probability for r in breach_forecast(spark.createDataFrame(rows + later, TRAFFIC), users, DAY).collect()}
    assert found == pytest.approx(again) and set(found) == {"heavy", "light", "idle"}
    assert found["heavy"] > 0.8 and found["light"] < 0.2 and 0 <= found["idle"] < 0.5
    none = breach_forecast(spark.createDataFrame([], TRAFFIC), users, DAY).collect()
    assert sorted((r.id, r.day, r.probability) for r in none) == [("heavy", DAY, 0.0), ("idle", DAY, 0.0), ("light", DAY, 0.0)]
