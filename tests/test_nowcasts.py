from pyspark.sql import functions as F
import pytest

from tests.oracle import sf_dir
from tickwise.plans import nowcasts, surprises
from tickwise.sources import tables


@pytest.fixture(scope="module")
def releases(spark):
    return tables.macro_indicators(spark, sf_dir("odd"))


@pytest.fixture(scope="module")
def found(releases):
    return nowcasts.headline_nowcast(releases).toPandas()


def test_nowcasts_cover_the_last_releases_and_beat_standing_still(releases, found):
    latest = surprises.indicator_surprise(releases).toPandas().dropna(subset=["first_value"])
    for name, own in found.groupby("indicator_name"):
        wanted = latest[latest["indicator_name"] == name].sort_values("date").tail(24)
        assert dict(zip(own["date"], own["first_value"])) == dict(zip(wanted["date"], wanted["first_value"]))
        error, still = ((own[column] - own["first_value"]).abs().mean() for column in ("nowcast", "last_known"))
        assert error <= 1.15 * still
        if name in ("gdp", "inflation_cpi"):
            assert error < 0.95 * still
    assert found["nowcast"].notna().all() and found["indicator_name"].nunique() == 4


def test_what_lands_later_never_changes_a_nowcast(releases, found):
    row = found[found["indicator_name"] == "inflation_cpi"].sort_values("date").iloc[10]
    moment = F.lit(row["released_at"])
    # The release itself has to stay, or there is nothing to predict; its value may be any.
    itself = (F.col("indicator_name") == "inflation_cpi") & (F.col("date") == F.lit(row["date"]))
    altered = releases.where((F.col("extracted_at") < moment) | itself).withColumn(
        "value", F.when(F.col("extracted_at") < moment, F.col("value")).otherwise(-999.0))
    again = nowcasts.headline_nowcast(altered).toPandas()
    again = again[(again["indicator_name"] == "inflation_cpi") & (again["date"] == row["date"])].iloc[0]
    assert again["first_value"] == -999.0
    assert again["nowcast"] == pytest.approx(row["nowcast"], rel=1e-12) and again["last_known"] == row["last_known"]


def test_first_releases_are_expected_at_zero(spark, releases):
    first = releases.where("indicator_name = 'gdp' and value is not null").orderBy("extracted_at").limit(1)
    (row,) = nowcasts.headline_nowcast(first).collect()
    assert (row.nowcast, row.last_known) == (0.0, None)
    assert nowcasts.headline_nowcast(releases.where("false")).count() == 0
