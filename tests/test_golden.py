"""Hand-computed results for the golden raw rows."""

from __future__ import annotations

import datetime

import pytest

from matchform.operators import champions, cleaning, metrics
from tests.fixtures import golden_raw


@pytest.fixture(scope="module")
def cleaned(spark):
    return cleaning.silver_transform(golden_raw(spark)).cache()


def test_cleaning_keeps_ranked_rows_once(cleaned):
    rows = {(r.puuid, r.gameCreation): r for r in cleaned.collect()}
    assert len(rows) == cleaned.count() == 9
    first = rows[("A", 1704067200000 + 3600000)]
    assert first.fecha_local == datetime.datetime(2023, 12, 31, 22, 0)
    assert first.kda == pytest.approx(7.5)
    kdas = sorted(round(r.kda, 2) for r in rows.values() if r.puuid == "A")
    assert kdas == [0.0, 0.12, 0.67, 2.0, 3.25, 7.5, 16.0]
    lux = rows[("A", 1704067200000 + 3 * 3600000)]
    assert lux.visionScore == 130
    assert any(r.lane is None for r in rows.values())


def test_player_kpis(cleaned):
    got = {r.puuid: r for r in metrics.player_kpis(cleaned).collect()}
    a, b = got["A"], got["B"]
    assert a.games == 7
    assert a.win_rate == pytest.approx(57.142857, abs=1e-6)
    assert a.win_rate_delta == pytest.approx(7.142857, abs=1e-6)
    assert a.kda == pytest.approx(2.590909, abs=1e-6)
    assert a.kda_delta == pytest.approx(0.990909, abs=1e-6)
    assert a.vision == pytest.approx(31.0)
    assert a.vision_delta == pytest.approx(13.5)
    assert (b.games, b.win_rate, b.win_rate_delta, b.kda, b.kda_delta, b.vision, b.vision_delta) == (
        2, 50.0, None, 10.0, 10.0, 45.0, None,
    )


def test_champion_pool(cleaned):
    got = sorted(
        (r.puuid, r.games, r.championName, r.win_rate, r.kda, r.position)
        for r in champions.champion_pool(cleaned).collect()
    )
    assert got == [
        ("A", 1, "Lux", 100.0, None, 3),
        ("A", 1, "Zed", 0.0, None, 4),
        ("A", 2, "Garen", 50.0, 0.88, 2),
        ("A", 3, "Ahri", 66.7, 1.29, 1),
        ("B", 2, "Lux", 50.0, None, 1),
    ]


def test_narrow_cleaning_wraps(spark):
    narrow = cleaning.silver_transform_narrow(golden_raw(spark))
    lux = narrow.where("championName = 'Lux' AND puuid = 'A'").first()
    assert lux.visionScore == -126
    assert lux.kda == pytest.approx(16.0)
    assert dict(narrow.dtypes)["kills"] == "tinyint"
    assert dict(narrow.dtypes)["item0"] == "smallint"


def test_rejects_give_reasons(spark):
    rejects = cleaning.silver_rejects(golden_raw(spark)).collect()
    reasons = sorted(r.reason for r in rejects)
    assert reasons == ["duplicate", "junk_lane", "unranked_queue"]


def test_cast_policies(spark):
    df = spark.createDataFrame([(130, None), (-3, 5)], "v long, w long")
    wrap = [tuple(r) for r in cleaning.cast_columns(df, {"v": "tinyint"}, "wrap").collect()]
    assert wrap == [(-126, None), (-3, 5)]
    null = [tuple(r) for r in cleaning.cast_columns(df, {"v": "tinyint"}, "null").collect()]
    assert null == [(None, None), (-3, 5)]
    with pytest.raises(Exception):
        cleaning.cast_columns(df, {"v": "tinyint"}, "error").collect()
