"""Wide listing rows must avoid huge whole-stage codegen methods, which run slowly on the JVM."""

from pyspark.sql import DataFrameWriter

from pricing_lake.models import trials
from tests.builders import listing, listings

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def test_commit_limits_codegen_method_size_unless_set_in_session(
    spark, lake, monkeypatch
):
    session = spark.newSession()
    observed_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        observed_limits.append(session.conf.get(METHOD_LIMIT_SETTING))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    lake.bronze.append(listings(session, listing(1)))
    assert session.conf.get(METHOD_LIMIT_SETTING, None) is None
    session.conf.set(METHOD_LIMIT_SETTING, "20000")
    lake.bronze.append(listings(session, listing(2)))
    assert observed_limits == ["2000", "20000"]


def test_training_data_limits_codegen_method_size_while_caching(spark, monkeypatch):
    original_conf = spark.conf.getAll
    observed_limits = []
    original_cached = trials.cached

    def spy_cached(df):
        observed_limits.append(spark.conf.get(METHOD_LIMIT_SETTING))
        return original_cached(df)

    monkeypatch.setattr(trials, "cached", spy_cached)
    labelled_df = trials.labelled(listings(spark, *map(listing, range(20))))
    with trials.training_data(labelled_df, features=["accommodates"]) as data:
        assert data.rows.is_cached and spark.conf.getAll == original_conf
    assert observed_limits == ["2000"] and not data.rows.is_cached
